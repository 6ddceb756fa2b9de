"""Reference SQL (DuckDB) of the log and archive jobs in ``files.py``."""

from __future__ import annotations

from postpulse.plans.posts_sql import post_line_checks

LOG_POSTS_SQL = (
    "WITH " + post_line_checks("log_lines", "line") + "\n"
    "SELECT file_path, ts, f[2] AS user_name, f[3] AS text, age, f[5] AS gender FROM checked_lines WHERE reason IS NULL"
)

DISTINCT_LOG_LINES_SQL = "SELECT DISTINCT file_path, line FROM log_lines"

# Python's str.isspace() white space: Unicode White_Space plus the separators 0x1C-0x1F.
_SPACE = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}"
          "\\x{205F}\\x{3000}]")


def _tidy(piece: str) -> str:
    no_quotes = "replace(" + piece + ", '\"', '')"
    stripped = "regexp_replace(" + no_quotes + ", '^" + _SPACE + "+|" + _SPACE + "+$', '', 'g')"
    return "regexp_replace(" + stripped + ", '" + _SPACE + "+', ' ', 'g')"


ARCHIVE_POSTS_SQL = (
    "WITH pieces AS (SELECT source_file, string_split(line, '\",\"') AS p FROM archive_lines)\n"
    "SELECT source_file, " + _tidy("p[5]") + " AS user_name, " + _tidy("p[6]") + " AS text FROM pieces WHERE len(p) >= 6"
)
