"""Reference SQL (DuckDB) of the table-writing jobs in ``history.py``: what the written tables hold."""

from __future__ import annotations

from postpulse.plans.posts_sql import POSTS_CTES, TOPIC_CTES, TWELVE, window_end_of

_COUNTS = (
    "history AS (\n"
    "  SELECT 'word' AS kind, " + window_end_of("k") + " AS window_end, term AS term1, NULL::VARCHAR AS term2, age, gender, "
    "count(*)::BIGINT AS count FROM words, " + TWELVE + " GROUP BY 2, 3, 5, 6\n"
    "  UNION ALL SELECT 'tag', " + window_end_of("k") + ", term, NULL::VARCHAR, age, gender, count(*)::BIGINT FROM tags, "
    + TWELVE + " GROUP BY 2, 3, 5, 6\n"
    "  UNION ALL SELECT 'bigram', " + window_end_of("k") + ", word1, word2, NULL::INTEGER, NULL::VARCHAR, count(*)::BIGINT "
    "FROM bigrams, " + TWELVE + " GROUP BY 2, 3, 4)\n"
)

TREND_HISTORY_SQL = TOPIC_CTES + _COUNTS + "SELECT * FROM history"

_DIR = "CASE kind WHEN 'word' THEN 'wordCountSplit' WHEN 'tag' THEN 'tagCountSplit' ELSE 'bigramSplit' END"

LEGACY_COUNT_LINES_SQL = (
    TOPIC_CTES + _COUNTS + ",\n"
    "lines AS (SELECT " + _DIR + " || '/-' || (epoch_ms(window_end))::VARCHAR || '/part-00000' AS file_path, "
    "CASE WHEN kind = 'bigram' THEN term1 || ' ' || term2 || ' ' || count::VARCHAR "
    "ELSE term1 || ' ' || age::VARCHAR || ' ' || gender || ' ' || count::VARCHAR END AS line, * FROM history)\n"
    "SELECT file_path, (row_number() OVER (PARTITION BY file_path ORDER BY CASE WHEN kind = 'bigram' THEN 0 ELSE -count END, "
    "term1, term2, age, gender))::INTEGER AS line_no, line FROM lines"
)

POST_TABLE_SQL = (
    "WITH unique_records AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_key, payload "
    "ORDER BY broker_ts, topic_name, msg_partition, msg_offset) AS rn FROM feed_records WHERE payload IS NOT NULL) WHERE rn = 1),\n"
    + POSTS_CTES.replace("FROM feed_records", "FROM unique_records") + "\n"
    "SELECT topic_name, msg_partition, msg_offset, broker_ts, ts, user_name, text, age, gender FROM posts"
)

PUBLISHED_RECORDS_SQL = "SELECT 'posts.live' AS topic, NULL::BLOB AS key, encode(line) AS value FROM log_lines"

