"""Reference SQL (DuckDB) of the analyses in ``insights.py`` whose results are exact."""

from __future__ import annotations

from postpulse.plans.posts_sql import TOPIC_CTES, TWELVE, window_end_of

_MINUTE_END = "make_timestamp(((floor(epoch(ts) / 60))::BIGINT + 1) * 60 * 1000000)"
_BAND = ("CASE WHEN age < 20 THEN '10s' WHEN age < 30 THEN '20s' WHEN age < 40 THEN '30s' WHEN age < 50 THEN '40s' "
         "WHEN age < 60 THEN '50s' WHEN age < 70 THEN '60s' END")

MINUTE_TRENDS_BY_AGE_BAND_SQL = (
    TOPIC_CTES + "counts AS (SELECT " + _MINUTE_END + " AS minute_end, " + _BAND + " AS age_band, term AS word, count(*)::BIGINT AS count "
    "FROM words GROUP BY 1, 2, 3)\n"
    "SELECT minute_end, age_band, rank::INTEGER AS rank, word, count FROM (SELECT *, row_number() OVER "
    "(PARTITION BY minute_end, age_band ORDER BY count DESC, word) AS rank FROM counts) WHERE rank <= 10"
)

_MINUTE_COUNTS = "counts AS (SELECT " + _MINUTE_END + " AS minute_end, term AS word, count(*)::BIGINT AS count FROM words GROUP BY 1, 2)"

TERM_GROWTH_SQL = (
    TOPIC_CTES + _MINUTE_COUNTS + "\n"
    "SELECT c.minute_end, c.word, c.count, coalesce(p.count, 0)::BIGINT AS previous, (c.count - coalesce(p.count, 0))::BIGINT AS growth "
    "FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.minute_end = c.minute_end - INTERVAL 1 MINUTE"
)

TRENDING_BURSTS_SQL = (
    TOPIC_CTES + _MINUTE_COUNTS + ",\n"
    "based AS (SELECT c.minute_end, c.word, c.count, coalesce((SELECT sum(p.count) FROM counts p WHERE p.word = c.word "
    "AND p.minute_end >= c.minute_end - INTERVAL 10 MINUTE AND p.minute_end < c.minute_end), 0) / 10.0 AS baseline FROM counts c "
    "WHERE c.count >= 20)\n"
    "SELECT minute_end, word, count, baseline::DOUBLE AS baseline FROM based WHERE count >= 3 * baseline"
)

EMERGING_TERMS_SQL = (
    TOPIC_CTES + "per_word AS (SELECT term AS word, min(ts) AS first_seen, count(*)::BIGINT AS total FROM words GROUP BY 1)\n"
    "SELECT * FROM per_word WHERE first_seen >= TIMESTAMP '2026-05-04 17:30:00' AND total >= 20"
)

PREFIX_COMPLETION_SQL = (
    TOPIC_CTES + "totals AS (SELECT term AS word, count(*)::BIGINT AS total FROM words GROUP BY 1),\n"
    "prefixes AS (SELECT substr(word, 1, l) AS prefix, word, total FROM totals, (SELECT unnest([1, 2, 3]) AS l) AS ls "
    "WHERE length(word) >= l)\n"
    "SELECT prefix, rank::INTEGER AS rank, word, total FROM (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY total DESC, word) AS rank "
    "FROM prefixes) WHERE rank <= 5"
)

NEXT_WORD_TABLE_SQL = (
    TOPIC_CTES + "pairs AS (SELECT word1, word2, count(*)::BIGINT AS pairs FROM bigrams GROUP BY 1, 2)\n"
    "SELECT word1, rank::INTEGER AS rank, word2, pairs FROM (SELECT *, row_number() OVER (PARTITION BY word1 ORDER BY pairs DESC, word2) AS rank "
    "FROM pairs) WHERE rank <= 3"
)

WORD_PMI_SQL = (
    TOPIC_CTES + "post_terms AS (SELECT DISTINCT topic_name, msg_partition, msg_offset, term FROM terms),\n"
    "c AS (SELECT term, count(*) AS c FROM post_terms GROUP BY 1),\n"
    "total AS (SELECT count(*) AS p FROM (SELECT DISTINCT topic_name, msg_partition, msg_offset FROM post_terms)),\n"
    "pairs AS (SELECT x.term AS term_x, y.term AS term_y, count(*)::BIGINT AS pair_posts FROM post_terms x JOIN post_terms y "
    "ON x.topic_name = y.topic_name AND x.msg_partition = y.msg_partition AND x.msg_offset = y.msg_offset AND x.term < y.term "
    "GROUP BY 1, 2 HAVING count(*) >= 10)\n"
    "SELECT term_x, term_y, pair_posts, log10(total.p * pair_posts / (cx.c * cy.c)) AS pmi FROM pairs "
    "JOIN c cx ON cx.term = term_x JOIN c cy ON cy.term = term_y, total"
)

WATCH_SERIES_BACKFILL_SQL = (
    TOPIC_CTES + "targets AS (SELECT DISTINCT term FROM watch_terms WHERE board = 'live_plot'),\n"
    "grid AS (SELECT unnest(generate_series(TIMESTAMP '2026-05-04 17:00:05', TIMESTAMP '2026-05-04 20:00:00', INTERVAL 5 SECOND)) AS window_end),\n"
    "counts AS (SELECT " + window_end_of("k") + " AS window_end, term, count(*) AS n FROM terms, " + TWELVE
    + " WHERE term IN (SELECT term FROM targets) GROUP BY 1, 2)\n"
    "SELECT g.window_end, t.term, coalesce(c.n, 0)::BIGINT AS count FROM grid g CROSS JOIN targets t "
    "LEFT JOIN counts c ON c.window_end = g.window_end AND c.term = t.term"
)

_TAG_POSTS = ("post_tags AS (SELECT DISTINCT topic_name, msg_partition, msg_offset, term AS tag FROM tags)")

TAG_TOPIC_CLUSTERS_SQL = (
    TOPIC_CTES + _TAG_POSTS + ",\n"
    "edges AS (SELECT x.tag AS a, y.tag AS b FROM post_tags x JOIN post_tags y ON x.topic_name = y.topic_name "
    "AND x.msg_partition = y.msg_partition AND x.msg_offset = y.msg_offset AND x.tag < y.tag GROUP BY 1, 2 HAVING count(*) >= 3),\n"
    "links AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),\n"
    "nodes AS (SELECT DISTINCT tag FROM post_tags),\n"
    "reach AS (SELECT tag, tag AS other FROM nodes UNION SELECT reach.tag, links.b FROM reach JOIN links ON links.a = reach.other),\n"
    "labels AS (SELECT tag, min(other) AS cluster_id FROM reach GROUP BY 1)\n"
    "SELECT tag, cluster_id, (count(*) OVER (PARTITION BY cluster_id))::BIGINT AS cluster_size FROM labels"
).replace("WITH ", "WITH RECURSIVE ", 1)

POSTER_ACTIVITY_RATE_SQL = (
    TOPIC_CTES + "per_user AS (SELECT " + _MINUTE_END + " AS minute_end, user_name, count(*)::BIGINT AS posts FROM posts GROUP BY 1, 2),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY minute_end ORDER BY posts DESC, user_name) AS rank, "
    "sum(posts) OVER (PARTITION BY minute_end) AS all_posts FROM per_user)\n"
    "SELECT minute_end, rank::INTEGER AS rank, user_name, posts, posts / all_posts AS share FROM ranked WHERE rank <= 5"
)

TAG_SHARE_BY_AGE_BAND_SQL = (
    TOPIC_CTES + "uses AS (SELECT make_timestamp(((floor(epoch(ts) / 3600))::BIGINT + 1) * 3600 * 1000000) AS hour_end, "
    + _BAND + " AS age_band, term AS tag, count(*)::BIGINT AS uses FROM tags GROUP BY 1, 2, 3)\n"
    "SELECT hour_end, age_band, tag, uses, uses / sum(uses) OVER (PARTITION BY hour_end, age_band) AS share FROM uses"
)
