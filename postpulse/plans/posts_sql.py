"""Shared DuckDB SQL fragments stating, table by table, what the topic jobs compute.

They are written independently of the Spark code (regular expressions instead of the string
shortcuts, explicit window lists instead of ``F.window``) and serve as the reference the tests
compare the Spark results with.  Tables are registered as views under their own names.
"""

from __future__ import annotations

_CONT = "[89AB][0-9A-F] "
# One UTF-8 unit in space-separated upper-case hex: a full sequence or its longest valid prefix
# (which decodes to one replacement character), else any single byte.
UTF8_UNIT_PATTERN = "|".join([
    "[0-7][0-9A-F] ",
    "(?:C[2-9A-F]|D[0-9A-F]) (?:" + _CONT + ")?",
    "E0 (?:[AB][0-9A-F] (?:" + _CONT + ")?)?",
    "E[1-9ABCEF] (?:" + _CONT + "(?:" + _CONT + ")?)?",
    "ED (?:[89][0-9A-F] (?:" + _CONT + ")?)?",
    "F0 (?:[9AB][0-9A-F] (?:" + _CONT + "(?:" + _CONT + ")?)?)?",
    "F[1-3] (?:" + _CONT + "(?:" + _CONT + "(?:" + _CONT + ")?)?)?",
    "F4 (?:8[0-9A-F] (?:" + _CONT + "(?:" + _CONT + ")?)?)?",
    "[0-9A-F]{2} ",
])

# Payload bytes decoded as UTF-8, each invalid sequence replaced by U+FFFD.
UTF8_REPAIRED_PAYLOAD = (
    "coalesce(try(decode(payload)), array_to_string(list_transform("
    "regexp_extract_all(regexp_replace(hex(payload), '(..)', '\\1 ', 'g'), '" + UTF8_UNIT_PATTERN + "'), "
    "lambda u: coalesce(try(decode(unhex(replace(u, ' ', '')))), chr(65533))), ''))"
)

TIME_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def post_line_checks(source: str, line: str) -> str:
    """CTEs ``split_lines`` and ``checked_lines`` over ``source`` whose ``line`` column is a post line."""
    return (
        "split_lines AS (SELECT *, string_split(regexp_replace(" + line + ", '\\t+$', ''), chr(9)) AS f FROM " + source + "),\n"
        "typed_lines AS (SELECT *, CASE WHEN regexp_full_match(f[1], '" + TIME_PATTERN + "') "
        "THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS ts, "
        "CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN try_cast(f[4] AS INTEGER) END AS age FROM split_lines),\n"
        "checked_lines AS (SELECT *, CASE WHEN " + line + " IS NULL THEN 'tombstone' WHEN len(f) <> 5 THEN 'field_count' "
        "WHEN ts IS NULL THEN 'bad_time' WHEN age IS NULL THEN 'bad_age' END AS reason FROM typed_lines)"
    )


# CTEs: records (raw_line decoded), checked_lines, posts (valid posts of the topic).
POSTS_CTES = (
    "records AS (SELECT topic_name, msg_partition, msg_offset, timezone('UTC', broker_ts) AS broker_ts, payload, "
    "CASE WHEN payload IS NULL THEN NULL ELSE " + UTF8_REPAIRED_PAYLOAD + " END AS raw_line FROM feed_records),\n"
    + post_line_checks("records", "raw_line") + ",\n"
    "posts AS (SELECT topic_name, msg_partition, msg_offset, broker_ts, ts, f[2] AS user_name, f[3] AS text, "
    "age, f[5] AS gender FROM checked_lines WHERE reason IS NULL)"
)

CLEAN_TEXT = (
    "lower(regexp_replace(regexp_replace(text, '[!\"$-/:-@\\[-`{-~]', '', 'g'), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g'))"
)

# CTEs after POSTS_CTES: tokenized (posts with tokens), stop, occurrences, terms, bigrams.
TERMS_CTES = (
    "tokenized AS (SELECT *, list_filter(string_split(" + CLEAN_TEXT + ", ' '), "
    "lambda w: regexp_full_match(w, '[a-z0-9]*#*[a-z][a-z0-9]*')) AS tokens FROM posts),\n"
    "stop AS (SELECT DISTINCT lower(entry) AS term FROM stop_entries),\n"
    "occurrences AS (SELECT topic_name, msg_partition, msg_offset, ts, age, gender, user_name, pos, tokens[pos] AS term, tokens "
    "FROM (SELECT *, unnest(generate_series(1, len(tokens))) AS pos FROM tokenized)),\n"
    "terms AS (SELECT * FROM occurrences WHERE term NOT IN (SELECT term FROM stop)),\n"
    "words AS (SELECT * FROM terms WHERE regexp_full_match(term, '[a-z0-9]*[a-z][a-z0-9]*')),\n"
    "tags AS (SELECT * FROM terms WHERE regexp_full_match(term, '#[a-z][a-z0-9]*')),\n"
    "bigrams AS (SELECT topic_name, msg_partition, msg_offset, ts, pos, tokens[pos] AS word1, tokens[pos + 1] AS word2 "
    "FROM occurrences WHERE pos < len(tokens))"
)

TOPIC_CTES = "WITH " + POSTS_CTES + ",\n" + TERMS_CTES + ",\n"


def window_end_of(k: str) -> str:
    """The k-th (1..12) window end after ``ts``, as a TIMESTAMP."""
    return "make_timestamp(((floor(epoch(ts) / 5))::BIGINT + " + k + ") * 5 * 1000000)"


TWELVE = "(SELECT unnest(range(1, 13)) AS k) AS slides"


def as_of_window_filter(col: str, as_of: str = "2026-05-04 20:00:00", n: int = 12) -> str:
    """``col`` lies in the newest ``n`` 5-second window ends up to ``as_of``."""
    return (col + " > TIMESTAMP '" + as_of + "' - INTERVAL " + str(n * 5) + " SECOND AND "
            + col + " <= TIMESTAMP '" + as_of + "'")
