"""Reference SQL (DuckDB) of the search for posts that never reached the topic."""

from __future__ import annotations

from postpulse.plans.posts_sql import post_line_checks

_LATIN1 = "unhex(array_to_string(list_transform(string_split(line, ''), lambda c: printf('%02X', unicode(c))), ''))"

UNSHIPPED_POSTS_SQL = (
    "WITH logged AS (SELECT line, min(file_path) AS file_path FROM log_lines GROUP BY line),\n" + post_line_checks("logged", "line") + "\n"
    "SELECT line, file_path, ts, f[2] AS user_name, f[3] AS text, age, f[5] AS gender FROM checked_lines WHERE reason IS NULL\n"
    "AND encode(line) NOT IN (SELECT payload FROM feed_records WHERE payload IS NOT NULL)\n"
    "AND (regexp_matches(line, '[^\\x{00}-\\x{FF}]') OR CASE WHEN NOT regexp_matches(line, '[^\\x{00}-\\x{FF}]') THEN " + _LATIN1 + " END\n"
    "NOT IN (SELECT payload FROM feed_records WHERE payload IS NOT NULL))"
)
