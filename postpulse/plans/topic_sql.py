"""Reference SQL (DuckDB) of the topic jobs in ``topic.py``."""

from __future__ import annotations

from postpulse.plans.posts_sql import CLEAN_TEXT, POSTS_CTES, TOPIC_CTES, TWELVE, UTF8_REPAIRED_PAYLOAD, window_end_of

_KEY = "topic_name, msg_partition, msg_offset"

VALID_POSTS_SQL = "WITH " + POSTS_CTES + "\nSELECT " + _KEY + ", broker_ts, ts, user_name, text, age, gender FROM posts"

REJECTED_RECORDS_SQL = (
    "WITH " + POSTS_CTES + "\nSELECT " + _KEY + ", reason, raw_line FROM checked_lines WHERE reason IS NOT NULL"
)

DECODED_PAYLOADS_SQL = (
    "SELECT " + _KEY + ", CASE WHEN try(decode(payload)) IS NOT NULL THEN 'utf-8' ELSE 'iso-8859-1' END AS encoding, "
    "coalesce(try(decode(payload)), array_to_string(list_transform(regexp_extract_all(hex(payload), '..'), "
    "lambda h: chr(('0x' || h)::INTEGER)), '')) AS line FROM feed_records WHERE payload IS NOT NULL"
)

CLEAN_TEXT_SQL = "WITH " + POSTS_CTES + "\nSELECT " + _KEY + ", " + CLEAN_TEXT + " AS clean_text FROM posts"

TOKENS_SQL = TOPIC_CTES + "done AS (SELECT 1)\nSELECT " + _KEY + ", tokens FROM tokenized"

POST_TERMS_SQL = TOPIC_CTES + "done AS (SELECT 1)\nSELECT " + _KEY + ", pos::INTEGER AS pos, ts, term, age, gender FROM terms"

POST_BIGRAMS_SQL = TOPIC_CTES + "done AS (SELECT 1)\nSELECT " + _KEY + ", pos::INTEGER AS pos, ts, word1, word2 FROM bigrams"

STOP_TERMS_SQL = "SELECT DISTINCT lower(entry) AS term FROM stop_entries"

UNMATCHABLE_STOP_ENTRIES_SQL = (
    "SELECT lower(entry) AS entry, count(*)::BIGINT AS occurrences FROM stop_entries "
    "WHERE NOT regexp_full_match(lower(entry), '[a-z0-9]*#*[a-z][a-z0-9]*') GROUP BY 1"
)


def _window_counts(source: str, keys: str, renamed: str) -> str:
    return (
        TOPIC_CTES + "done AS (SELECT 1)\nSELECT " + window_end_of("k") + " AS window_end, " + renamed
        + ", count(*)::BIGINT AS count FROM " + source + ", " + TWELVE + " GROUP BY ALL"
    ).replace("GROUP BY ALL", "GROUP BY 1, " + keys)


WINDOW_TERM_COUNTS_SQL = _window_counts("terms", "term, age, gender", "term, age, gender")
WINDOW_WORD_COUNTS_SQL = _window_counts("words", "term, age, gender", "term AS word, age, gender")
WINDOW_TAG_COUNTS_SQL = _window_counts("tags", "term, age, gender", "term AS tag, age, gender")
WINDOW_BIGRAM_COUNTS_SQL = _window_counts("bigrams", "word1, word2", "word1, word2")

WINDOW_POST_VOLUME_SQL = (
    TOPIC_CTES
    + "post_windows AS (SELECT " + window_end_of("k") + " AS window_end, count(*) AS posts FROM posts, " + TWELVE + " GROUP BY 1),\n"
    "term_windows AS (SELECT " + window_end_of("k") + " AS window_end, count(*) AS terms FROM terms, " + TWELVE + " GROUP BY 1)\n"
    "SELECT p.window_end, p.posts::BIGINT AS posts, coalesce(t.terms, 0)::BIGINT AS terms "
    "FROM post_windows p LEFT JOIN term_windows t USING (window_end)"
)

EARLIEST_COPIES_SQL = (
    "SELECT msg_offset, msg_partition, topic_name, msg_key, payload, timezone('UTC', broker_ts) AS broker_ts, ts_type FROM ("
    "SELECT *, row_number() OVER (PARTITION BY msg_key, payload ORDER BY broker_ts, topic_name, msg_partition, msg_offset) AS rn "
    "FROM feed_records WHERE payload IS NOT NULL) WHERE rn = 1"
)

FEED_RATE_PER_MINUTE_SQL = (
    "SELECT topic_name, msg_partition, date_trunc('minute', timezone('UTC', broker_ts)) AS minute, count(*)::BIGINT AS records, "
    "coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes FROM feed_records GROUP BY 1, 2, 3"
)

LATE_POST_REPORT_SQL = (
    "WITH " + POSTS_CTES + ",\n"
    "arrivals AS (SELECT broker_ts, max(ts) AS newest FROM posts GROUP BY 1),\n"
    "seen AS (SELECT broker_ts, max(newest) OVER (ORDER BY broker_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM arrivals)\n"
    "SELECT date_trunc('minute', p.broker_ts) AS arrival_minute, count(*)::BIGINT AS posts, "
    "count(*) FILTER (WHERE p.ts < s.before - INTERVAL 10 SECOND)::BIGINT AS late_posts, "
    "floor(max(epoch_us(p.broker_ts) - epoch_us(p.ts)) / 1000000)::BIGINT AS max_lag_seconds "
    "FROM posts p JOIN seen s USING (broker_ts) GROUP BY 1"
)

KEY_SKEW_PER_MINUTE_SQL = (
    "WITH per_key AS (SELECT date_trunc('minute', timezone('UTC', broker_ts)) AS minute, "
    "CASE WHEN msg_key IS NULL THEN NULL ELSE " + UTF8_REPAIRED_PAYLOAD.replace("payload", "msg_key") + " END AS msg_key, "
    "count(*) AS records FROM feed_records GROUP BY 1, 2),\n"
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY minute ORDER BY records DESC, msg_key ASC NULLS FIRST) AS rank, "
    "sum(records) OVER (PARTITION BY minute) AS all_records FROM per_key)\n"
    "SELECT minute, rank::INTEGER AS rank, msg_key, records::BIGINT AS records, records / all_records AS share "
    "FROM ranked WHERE rank <= 5"
)
