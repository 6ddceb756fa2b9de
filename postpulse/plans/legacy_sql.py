"""Reference SQL (DuckDB) of the jobs over stored count files in ``legacy.py``."""

from __future__ import annotations

from postpulse.plans.posts_sql import TOPIC_CTES, TWELVE, window_end_of

_INT = "'-?[0-9]+'"

COUNT_ROWS_CTES = (
    "WITH files AS (SELECT *, regexp_extract(file_path, '/(wordCount|tagCount|bigram)Split/-([0-9]+)/part-00000$', 1) AS fk, "
    "regexp_extract(file_path, '/(wordCount|tagCount|bigram)Split/-([0-9]+)/part-00000$', 2) AS ms, "
    "string_split(line, ' ') AS f FROM count_file_lines),\n"
    "typed AS (SELECT CASE fk WHEN 'wordCount' THEN 'word' WHEN 'tagCount' THEN 'tag' WHEN 'bigram' THEN 'bigram' END AS kind, "
    "make_timestamp(try_cast(ms AS BIGINT) * 1000) AS window_end, f, len(f) AS n FROM files WHERE fk <> ''),\n"
    "rows AS (\n"
    "  SELECT kind, window_end, f[1] AS term1, NULL::VARCHAR AS term2, try_cast(f[2] AS INTEGER) AS age, f[3] AS gender, "
    "try_cast(f[4] AS BIGINT) AS count FROM typed WHERE kind <> 'bigram' AND n = 4 AND regexp_full_match(f[2], " + _INT + ") "
    "AND regexp_full_match(f[4], " + _INT + ") AND try_cast(f[2] AS INTEGER) IS NOT NULL AND try_cast(f[4] AS BIGINT) IS NOT NULL\n"
    "  UNION ALL\n"
    "  SELECT kind, window_end, f[1], f[2], NULL::INTEGER, NULL::VARCHAR, try_cast(f[3] AS BIGINT) FROM typed "
    "WHERE kind = 'bigram' AND n = 3 AND regexp_full_match(f[3], " + _INT + ") AND try_cast(f[3] AS BIGINT) IS NOT NULL),\n"
    "as_of AS (SELECT max(window_end) AS t FROM typed),\n"
    "recent AS (SELECT rows.* FROM rows, as_of WHERE window_end > as_of.t - INTERVAL 60 SECOND AND window_end <= as_of.t)\n"
)

_LABEL = "CASE gender WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' WHEN 'o' THEN 'other' END"

DASHBOARD_HISTORY_LOAD_SQL = (
    COUNT_ROWS_CTES + "SELECT kind, window_end, strftime(window_end, '%H:%M:%S') AS window_label, term1, term2, age, gender, count FROM recent"
)


def _top_by_gender(kind: str, name: str) -> str:
    return (
        COUNT_ROWS_CTES.replace("recent AS", "recent0 AS") + ", recent AS (SELECT * FROM recent0 WHERE kind = '" + kind + "'),\n"
        "sums AS (SELECT gender, term1, sum(count)::BIGINT AS frequency FROM recent WHERE gender IN ('f', 'm', 'o') GROUP BY 1, 2)\n"
        "SELECT " + _LABEL + " AS gender, term1 AS " + name + ", frequency FROM (SELECT *, row_number() OVER "
        "(PARTITION BY gender ORDER BY frequency DESC, term1) AS rn FROM sums) WHERE rn <= 10"
    )


LEGACY_TOP_WORDS_BY_GENDER_SQL = _top_by_gender("word", "word")
LEGACY_TOP_TAGS_BY_GENDER_SQL = _top_by_gender("tag", "tag")

LEGACY_WORD_TREND_SQL = (
    COUNT_ROWS_CTES + "SELECT window_end, strftime(window_end, '%H:%M:%S') AS window_label, term1 AS word, sum(count)::BIGINT AS frequency "
    "FROM recent WHERE kind = 'word' AND term1 IN ('rain', 'train', 'coffee') GROUP BY 1, 2, 3 HAVING sum(count) > 0"
)

LEGACY_TAG_TREND_SQL = (
    COUNT_ROWS_CTES + "SELECT window_end, term1 AS tag, sum(count)::BIGINT AS frequency "
    "FROM recent WHERE kind = 'tag' AND term1 IN ('#brightfest', '#launchday', '#tidewatch') GROUP BY 1, 2 HAVING sum(count) > 0"
)

LEGACY_WORD_AGE_DISTRIBUTION_SQL = (
    COUNT_ROWS_CTES + "SELECT CASE WHEN age < 20 THEN '10s' WHEN age < 30 THEN '20s' WHEN age < 40 THEN '30s' WHEN age < 50 THEN '40s' "
    "WHEN age < 60 THEN '50s' WHEN age < 70 THEN '60s' END AS age_band, 'rain' AS word, sum(count)::BIGINT AS frequency "
    "FROM recent WHERE kind = 'word' AND term1 = 'rain' GROUP BY 1 HAVING sum(count) > 0"
)

LEGACY_NEXT_WORDS_SQL = (
    COUNT_ROWS_CTES + ", sums AS (SELECT term2 AS word2, sum(count)::BIGINT AS frequency FROM recent WHERE kind = 'bigram' "
    "AND term1 = 'morning' GROUP BY 1)\n"
    "SELECT rank::INTEGER AS rank, word2, frequency FROM (SELECT row_number() OVER (ORDER BY frequency DESC, word2) AS rank, * FROM sums) "
    "WHERE rank <= 10"
).replace("\n, sums", ",\nsums")

IMPORT_LEGACY_COUNTS_SQL = (
    COUNT_ROWS_CTES + "SELECT kind, window_end, term1, term2, age, gender, sum(count)::BIGINT AS count FROM rows GROUP BY ALL"
)

DAY_OVER_DAY_SQL = (
    TOPIC_CTES + COUNT_ROWS_CTES.removeprefix("WITH ") + ",\n"
    "marked AS (SELECT *, " + window_end_of("k") + " AS window_end FROM terms, " + TWELVE + "),\n"
    "today AS (SELECT CASE WHEN starts_with(term, '#') THEN 'tag' ELSE 'word' END AS kind, window_end, term, count(*) AS n FROM marked\n"
    "  WHERE regexp_full_match(term, '#?[a-z0-9]*[a-z][a-z0-9]*') AND NOT regexp_full_match(term, '#[0-9].*') GROUP BY ALL),\n"
    "yesterday AS (SELECT kind, window_end + INTERVAL 24 HOUR AS window_end, term1 AS term, sum(count) AS n FROM rows\n"
    "  WHERE kind <> 'bigram' AND term1 NOT IN (SELECT term FROM stop) GROUP BY ALL),\n"
    "shared AS (SELECT kind, window_end FROM today INTERSECT SELECT kind, window_end FROM yesterday),\n"
    "days AS (SELECT kind, window_end, term, coalesce(t.n, 0) AS today, coalesce(y.n, 0) AS yesterday\n"
    "  FROM today t FULL JOIN yesterday y USING (kind, window_end, term) SEMI JOIN shared USING (kind, window_end)),\n"
    "shares AS (SELECT *, today / nullif(sum(today) OVER w, 0) AS today_share, yesterday / nullif(sum(yesterday) OVER w, 0) AS yesterday_share\n"
    "  FROM days WINDOW w AS (PARTITION BY kind, window_end))\n"
    "SELECT kind, window_end, term, today::BIGINT AS today, yesterday::BIGINT AS yesterday, today_share, yesterday_share, "
    "today_share / nullif(yesterday_share, 0) AS lift FROM shares"
)
