"""Reference SQL (DuckDB) of the jobs in ``upkeep.py``."""

from __future__ import annotations

from postpulse.plans.history_sql import TREND_HISTORY_SQL

_CUT = "TIMESTAMP '2026-05-04 19:00:00'"
_HOUR_END = "make_timestamp(((floor(epoch(ts) / 3600))::BIGINT + 1) * 3600 * 1000000)"

RETAINED_HISTORY_SQL = TREND_HISTORY_SQL.removesuffix("SELECT * FROM history") + (
    ", uses AS (SELECT 'word' AS kind, ts, term AS term1, NULL::VARCHAR AS term2, age, gender FROM words "
    "UNION ALL SELECT 'tag', ts, term, NULL, age, gender FROM tags "
    "UNION ALL SELECT 'bigram', ts, word1, word2, NULL, NULL FROM bigrams)\n"
    "SELECT 'window' AS grain, kind, window_end AS period_end, term1, term2, age, gender, count FROM history WHERE window_end > " + _CUT + "\n"
    "UNION ALL SELECT 'hour', kind, " + _HOUR_END + ", term1, term2, age, gender, count(*)::BIGINT FROM uses WHERE ts < " + _CUT + " "
    "GROUP BY ALL"
)

HISTORY_WITHOUT_AUTHOR_SQL = TREND_HISTORY_SQL.replace("WHERE reason IS NULL)", "WHERE reason IS NULL AND f[2] <> 'relay_desk')", 1)

