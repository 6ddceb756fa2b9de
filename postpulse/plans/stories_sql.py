"""Reference SQL (DuckDB) of the breaking stories."""

from __future__ import annotations

from postpulse.plans.insights_sql import TRENDING_BURSTS_SQL

_KEY = "topic_name, msg_partition, msg_offset"

# The statement of the bursting words ends in a plain SELECT, which becomes one more table.
_HEAD, _BURSTS = TRENDING_BURSTS_SQL.rsplit(")\n", 1)

STORIES_SQL = _HEAD.replace("WITH ", "WITH RECURSIVE ", 1) + "),\nbursts AS (" + _BURSTS + (
    "),\n"
    "held AS (SELECT DISTINCT minute_end, word, " + _KEY + ", ts FROM words JOIN bursts ON term = word "
    "AND ts < minute_end AND ts >= minute_end - INTERVAL 1 MINUTE),\n"
    "edges AS (SELECT minute_end, x.word AS a, y.word AS b FROM held x JOIN held y USING (minute_end, " + _KEY + ") WHERE x.word <> y.word "
    "GROUP BY ALL HAVING count(*) >= 3),\n"
    "reach AS (SELECT minute_end, word, word AS other FROM bursts UNION SELECT r.minute_end, r.word, e.b FROM reach r "
    "JOIN edges e ON e.minute_end = r.minute_end AND e.a = r.other),\n"
    "labels AS (SELECT minute_end, word, min(other) AS story_id FROM reach GROUP BY ALL),\n"
    "per_post AS (SELECT minute_end, story_id, " + _KEY + ", ts, count(*) AS n FROM held JOIN labels USING (minute_end, word) GROUP BY ALL),\n"
    "told AS (SELECT *, count(*) OVER (PARTITION BY minute_end, story_id) AS posts, row_number() OVER (PARTITION BY minute_end, story_id "
    "ORDER BY n DESC, ts, " + _KEY + ") AS place FROM per_post)\n"
    "SELECT minute_end, story_id, (SELECT list(word ORDER BY word) FROM labels l WHERE l.minute_end = told.minute_end AND l.story_id = told.story_id) AS words, "
    "posts::BIGINT AS posts, text AS headline FROM told JOIN posts p USING (" + _KEY + ", ts) WHERE place = 1"
)
