"""Reference SQL (DuckDB) of the search index."""

from __future__ import annotations

from postpulse.plans.posts_sql import TOPIC_CTES

SUGGESTIONS_SQL = (
    TOPIC_CTES + "places AS (SELECT tokens[pos] AS a, tokens[pos + 1] AS b, tokens[pos + 2] AS c FROM occurrences WHERE pos < len(tokens)),\n"
    "offers AS (SELECT 'two_words' AS shape, a || ' ' || b AS typed, c AS suggestion FROM places WHERE c IS NOT NULL\n"
    "  UNION ALL SELECT 'word_and_part', a || ' ' || b[:n], b FROM places, (SELECT unnest([1, 2, 3]) AS n) WHERE n <= length(b)),\n"
    "totals AS (SELECT shape, typed, suggestion, count(*)::BIGINT AS total FROM offers GROUP BY ALL)\n"
    "SELECT shape, typed, rank::INTEGER AS rank, suggestion, total FROM (SELECT *, row_number() OVER "
    "(PARTITION BY shape, typed ORDER BY total DESC, suggestion) AS rank FROM totals) WHERE rank <= 5"
)

CORRECTIONS_SQL = (
    TOPIC_CTES + "uses AS (SELECT term AS word, count(*)::BIGINT AS uses FROM words GROUP BY 1)\n"
    "SELECT t.word AS typed, s.word AS suggestion, t.uses AS typed_uses, s.uses AS suggestion_uses FROM uses t JOIN uses s\n"
    "ON s.uses >= 10 * t.uses AND length(t.word) >= 4 AND abs(length(t.word) - length(s.word)) <= 1 AND damerau_levenshtein(t.word, s.word) = 1\n"
    "QUALIFY row_number() OVER (PARTITION BY t.word ORDER BY s.uses DESC, s.word) = 1"
)
