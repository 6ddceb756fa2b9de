"""Reference SQL (DuckDB) of the dashboard reports in ``dashboard.py``.

Each states the report over the per-window counts themselves (every occurrence expanded into its
twelve windows, then the newest windows kept), the plain form that the Spark jobs shortcut.
"""

from __future__ import annotations

from postpulse.plans.posts_sql import TOPIC_CTES, TWELVE, as_of_window_filter, window_end_of


def _windowed(source: str, name: str, cols: str) -> str:
    return (name + " AS (SELECT * FROM (SELECT " + window_end_of("k") + " AS window_end, " + cols + " FROM "
            + source + ", " + TWELVE + ") WHERE " + as_of_window_filter("window_end") + ")")


_LABEL = "CASE gender WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' WHEN 'o' THEN 'other' END"


def _top_by_gender(source: str, name: str) -> str:
    return (
        TOPIC_CTES + _windowed(source, "recent", "term, gender") + ",\n"
        "sums AS (SELECT gender, term, sum(1)::BIGINT AS frequency FROM recent WHERE gender IN ('f', 'm', 'o') GROUP BY 1, 2),\n"
        "ranked AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY frequency DESC, term) AS rn FROM sums)\n"
        "SELECT " + _LABEL + " AS gender, term AS " + name + ", frequency FROM ranked WHERE rn <= 10"
    )


TOP_WORDS_BY_GENDER_SQL = _top_by_gender("words", "word")
TOP_TAGS_BY_GENDER_SQL = _top_by_gender("tags", "tag")


def _trend(source: str, name: str, terms: str) -> str:
    return (
        TOPIC_CTES + _windowed(source, "recent", "term") + "\n"
        "SELECT window_end, term AS " + name + ", count(*)::BIGINT AS frequency FROM recent WHERE term IN (" + terms + ") GROUP BY 1, 2"
    )


WORD_TREND_SQL = _trend("words", "word", "'rain', 'train', 'coffee'")
TAG_TREND_SQL = _trend("tags", "tag", "'#brightfest', '#launchday', '#tidewatch'")
TAG_MENU_TREND_SQL = _trend("tags", "tag", "SELECT term FROM watch_terms WHERE board = 'tag_menu'")

WORD_AGE_DISTRIBUTION_SQL = (
    TOPIC_CTES + _windowed("words", "recent", "term, age") + "\n"
    "SELECT CASE WHEN age < 20 THEN '10s' WHEN age < 30 THEN '20s' WHEN age < 40 THEN '30s' WHEN age < 50 THEN '40s' "
    "WHEN age < 60 THEN '50s' WHEN age < 70 THEN '60s' END AS age_band, 'coffee' AS word, count(*)::BIGINT AS frequency "
    "FROM recent WHERE term = 'coffee' GROUP BY 1"
)

NEXT_WORDS_SQL = (
    TOPIC_CTES + _windowed("bigrams", "recent", "word1, word2") + ",\n"
    "sums AS (SELECT word2, count(*)::BIGINT AS frequency FROM recent WHERE word1 = 'coffee' GROUP BY 1)\n"
    "SELECT rank::INTEGER AS rank, word2, frequency FROM (SELECT row_number() OVER (ORDER BY frequency DESC, word2) AS rank, * FROM sums) "
    "WHERE rank <= 10"
)

LATEST_WINDOW_TOP_WORDS_SQL = (
    TOPIC_CTES + "recent AS (SELECT * FROM (SELECT " + window_end_of("k") + " AS window_end, term FROM words, " + TWELVE
    + ") WHERE window_end = TIMESTAMP '2026-05-04 20:00:00'),\n"
    "sums AS (SELECT term AS word, count(*)::BIGINT AS count FROM recent GROUP BY 1)\n"
    "SELECT rank::INTEGER AS rank, word, count FROM (SELECT row_number() OVER (ORDER BY count DESC, word) AS rank, * FROM sums) "
    "WHERE rank <= 20"
)
