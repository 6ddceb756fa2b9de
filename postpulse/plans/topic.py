"""Jobs over the stored post topic: record hygiene, posts, terms and per-window counts.

Each public function takes ``(spark, tables_dir)`` plus keyword parameters and returns a lazy
DataFrame; ``tables_dir`` holds one ``<table>.parquet`` per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import minute_start, pane_index
from postpulse.operators.dedupe import earliest_copies
from postpulse.operators.ordering import prior_max
from postpulse.operators.windows import WINDOW_SIZE_S, WINDOW_SLIDE_S, window_counts
from postpulse.plans.inputs import TopicInputs
from postpulse.sources.feed import RECORD_KEY, decode_payloads
from postpulse.sources.stop import unmatchable_stop_entries as unmatchable_entries
from postpulse.functions.text import clean_text, utf8_text
from postpulse.operators.ranking import top_k


def parse_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid five-field post lines of the topic as typed posts, one row per record."""
    return TopicInputs(spark, tables_dir).posts


def decode_mixed_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text of every record, decoded as UTF-8 where valid and as ISO-8859-1 otherwise."""
    return decode_payloads(TopicInputs(spark, tables_dir).records)


def normalize_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned text of every valid post: punctuation but '#' deleted, spaces collapsed, lower case."""
    posts = TopicInputs(spark, tables_dir).posts
    return posts.select(*RECORD_KEY, clean_text(F.col("text")).alias("clean_text"))


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered well-formed tokens of every valid post."""
    t = TopicInputs(spark, tables_dir)
    return t.tokenized().select(*RECORD_KEY, "tokens")


def explode_post_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-stop token occurrence with its position, post time, age and gender."""
    t = TopicInputs(spark, tables_dir)
    return t.terms().select(*RECORD_KEY, "pos", "ts", "term", "age", "gender")


def post_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered adjacent token pair of every valid post, stop words included."""
    t = TopicInputs(spark, tables_dir)
    return t.bigrams().select(*RECORD_KEY, "pos", "ts", "word1", "word2")


def load_stop_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set of lower-cased stop terms."""
    return TopicInputs(spark, tables_dir).stop


def unmatchable_stop_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop-file entries that can never remove a token, with how many lines give each."""
    return unmatchable_entries(TopicInputs(spark, tables_dir).table("stop_entries"))


def window_term_counts(spark: SparkSession, tables_dir: str, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Non-stop token occurrences per sliding window, term, age and gender."""
    t = TopicInputs(spark, tables_dir)
    return window_counts(t.terms(keep=["ts", "age", "gender"]), ["term", "age", "gender"], size_s=size_s, slide_s=slide_s, many_keys=True,
                         tasks=t.sum_tasks)


def window_word_counts(spark: SparkSession, tables_dir: str, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Per-window word counts by age and gender."""
    t = TopicInputs(spark, tables_dir)
    return window_counts(t.words(keep=["ts", "age", "gender"]), ["word", "age", "gender"], size_s=size_s, slide_s=slide_s, many_keys=True,
                         tasks=t.sum_tasks)


def window_tag_counts(spark: SparkSession, tables_dir: str, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Per-window hashtag counts by age and gender; the '#' is kept."""
    t = TopicInputs(spark, tables_dir)
    return window_counts(t.tags(keep=["ts", "age", "gender"]), ["tag", "age", "gender"], size_s=size_s, slide_s=slide_s, many_keys=True,
                         tasks=t.sum_tasks)


def window_bigram_counts(spark: SparkSession, tables_dir: str, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Per-window counts of adjacent token pairs, stop words kept, no audience split."""
    t = TopicInputs(spark, tables_dir)
    return window_counts(t.bigrams(keep=["ts"]), ["word1", "word2"], size_s=size_s, slide_s=slide_s, many_keys=True,
                         tasks=t.sum_tasks)


def window_post_volume(spark: SparkSession, tables_dir: str, size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Posts and counted terms in every sliding window that holds a post.

    Both counts are first taken per slide-long pane (a small table), and each pane is then
    spread over the windows holding it, so no per-post or per-term row is expanded.
    """
    t = TopicInputs(spark, tables_dir)
    k = size_s // slide_s
    pane = pane_index(F.col("ts"), slide_s).alias("pane")
    posts = t.posts.groupBy(pane).agg(F.count(F.lit(1)).alias("posts"))
    terms = t.terms(keep=["ts"]).groupBy(pane).agg(F.count(F.lit(1)).alias("terms"))
    panes = posts.join(terms, "pane", "left").fillna(0, ["terms"])
    spread = panes.select(F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + k)).alias("end_pane"), "posts", "terms")
    return spread.groupBy("end_pane").agg(
        F.sum("posts").alias("posts"), F.sum("terms").alias("terms")
    ).select(F.timestamp_seconds(F.col("end_pane") * slide_s).alias("window_end"), "posts", "terms")


def dedupe_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per group of re-sent copies (equal key and payload), the earliest one kept."""
    return earliest_copies(TopicInputs(spark, tables_dir).records)


def feed_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and payload bytes received per topic partition and minute of broker time."""
    records = TopicInputs(spark, tables_dir).records
    return records.groupBy("topic_name", "msg_partition", minute_start(F.col("broker_ts")).alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).cast("long").alias("payload_bytes"),
    )


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery lag (broker time minus post time,
    in seconds) per partition.  The sketches are merged map-side, so a hot partition is cheap."""
    posts = TopicInputs(spark, tables_dir).posts
    lag = (F.unix_micros("broker_ts") - F.unix_micros("ts")) / 1e6
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return posts.groupBy("msg_partition").agg(F.count(F.lit(1)).alias("posts"), q.alias("q")).select(
        "msg_partition", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def late_post_report(spark: SparkSession, tables_dir: str, allowance_s: int = 10) -> DataFrame:
    """Per arrival minute: posts, posts later than the allowance, and the largest lag.

    A post is late when its time is more than ``allowance_s`` before the newest post time among
    posts that reached the broker strictly earlier, which is what a watermark of that delay sees.
    """
    posts = TopicInputs(spark, tables_dir).posts
    seen = prior_max(posts, "broker_ts", "ts", "newest_before")
    late = F.col("ts") < F.col("newest_before") - F.expr(f"INTERVAL {allowance_s} SECONDS")
    lag_us = F.unix_micros("broker_ts") - F.unix_micros("ts")
    return seen.groupBy(minute_start(F.col("broker_ts")).alias("arrival_minute")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(late, 1)).alias("late_posts"),
        F.max(lag_us).alias("max_lag_us"),
    ).select(
        "arrival_minute", "posts", "late_posts",
        ((F.col("max_lag_us") - F.pmod("max_lag_us", F.lit(1_000_000))) / 1_000_000).cast("long").alias("max_lag_seconds"),
    )


def key_skew_per_minute(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` message keys with the most records in every minute of broker time, with their
    share of the minute's records: how uneven the key-based partitioning is and which keys need
    salting.  Unkeyed records form their own NULL group; keys are shown as UTF-8 text."""
    records = TopicInputs(spark, tables_dir).records.select(
        minute_start(F.col("broker_ts")).alias("minute"), "msg_key"
    )
    per_key = records.groupBy("minute", "msg_key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy(F.col("minute").alias("t_minute")).agg(F.sum("records").alias("all_records"))
    best = top_k(per_key, ["minute"], [F.desc("records"), F.asc_nulls_first("msg_key")], n)
    return best.join(totals, F.col("minute") == F.col("t_minute")).select(
        "minute", F.col("rank").cast("int").alias("rank"), utf8_text(F.col("msg_key")).alias("msg_key"), "records",
        (F.col("records") / F.col("all_records")).alias("share"),
    )
