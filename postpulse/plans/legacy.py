"""Jobs over the count files an older deployment kept, one root per writer.

``dashboard_history_load`` picks the newest N windows of every root and registers them as the
three views the dashboard's SQL reads (``wordCount``, ``tagCount``, ``bigram``); the legacy
reports answer the dashboard questions on those rows.  ``import_legacy_counts`` turns all windows
into one typed history table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.functions.time import hms_label
from postpulse.operators.tokens import remove_stop_terms, with_tokens
from postpulse.operators.trends import trend_occurrences, trend_window_counts
from postpulse.plans.history import posts_of_windows
from postpulse.plans.inputs import TopicInputs
from postpulse.plans.reports import age_distribution, followers, top_by_gender, trend
from postpulse.session import fresh_folder, work_root
from postpulse.sources.counts import HISTORY_COLUMNS, count_rows, dropped_count_lines, parse_count_lines
from postpulse.sources.history import read_history, write_history
from postpulse.sources.tables import read_table

DEFAULT_WINDOWS = 12
SLIDE_S = 5
VIEW_NAMES = {"word": "wordCount", "tag": "tagCount", "bigram": "bigram"}


def newest_window_end(rows: DataFrame):
    """The greatest window end of any window file, in microseconds since 1970.

    A number stays the same moment in every time zone, also in the hour that autumn repeats.
    """
    return rows.agg(F.unix_micros(F.max("window_end"))).first()[0]


def newest_windows(rows: DataFrame, n_windows: int, as_of=None, slide_s: int = SLIDE_S) -> DataFrame:
    """Rows of the newest ``n_windows`` window ends: ``(as_of - n*slide, as_of]``.

    With no ``as_of`` the newest stored window is used, so windows missing from the history
    count toward N as the stored grid does.
    """
    if as_of is None:
        as_of = newest_window_end(rows)
    if as_of is None:
        return rows.where(F.lit(False))
    newest = F.timestamp_micros(F.lit(as_of)) if isinstance(as_of, int) else F.lit(as_of)
    lo = newest - F.expr(f"INTERVAL {n_windows * slide_s} SECONDS")
    return rows.where((F.col("window_end") > lo) & (F.col("window_end") <= newest))


def dashboard_history_load(spark: SparkSession, tables_dir: str, n_windows: int = DEFAULT_WINDOWS,
                           as_of=None, register_views: bool = True) -> DataFrame:
    """Newest windows of every root with readable labels; also registers one view per kind."""
    lines = read_table(spark, tables_dir, "count_file_lines")
    if as_of is None:
        # The newest window of any window file, even one whose lines are all unreadable.
        parsed = parse_count_lines(lines)
        as_of = newest_window_end(parsed.where(F.col("kind").isNotNull()))
    recent = newest_windows(count_rows(lines), n_windows, as_of).select(
        "kind", "window_end", hms_label(F.col("window_end")).alias("window_label"),
        "term1", "term2", "age", "gender", "count",
    )
    if register_views:
        register_history_views(recent)
    return recent


def register_history_views(recent: DataFrame) -> None:
    """Temp views in the dashboard's own column names, one per kind."""
    recent.where(F.col("kind") == "word").select(
        F.col("window_label").alias("fileIndex"), "window_end", F.col("term1").alias("word"), "age", "gender", "count"
    ).createOrReplaceTempView(VIEW_NAMES["word"])
    recent.where(F.col("kind") == "tag").select(
        F.col("window_label").alias("fileIndex"), "window_end", F.col("term1").alias("tag"), "age", "gender", "count"
    ).createOrReplaceTempView(VIEW_NAMES["tag"])
    recent.where(F.col("kind") == "bigram").select(
        F.col("window_label").alias("fileIndex"), "window_end", F.col("term1").alias("word1"),
        F.col("term2").alias("word2"), "count"
    ).createOrReplaceTempView(VIEW_NAMES["bigram"])


def _recent(spark: SparkSession, tables_dir: str, kind: str, n_windows: int) -> DataFrame:
    rows = dashboard_history_load(spark, tables_dir, n_windows, register_views=False)
    return rows.where(F.col("kind") == kind)


def legacy_top_words_by_gender(spark: SparkSession, tables_dir: str, n_windows: int = DEFAULT_WINDOWS, n: int = 10) -> DataFrame:
    """Top ``n`` words per known gender over the newest stored windows, all roots together."""
    return top_by_gender(_recent(spark, tables_dir, "word", n_windows), "word", n)


def legacy_top_tags_by_gender(spark: SparkSession, tables_dir: str, n_windows: int = DEFAULT_WINDOWS, n: int = 10) -> DataFrame:
    """Top ``n`` hashtags per known gender over the newest stored windows."""
    return top_by_gender(_recent(spark, tables_dir, "tag", n_windows), "tag", n)


def legacy_word_trend(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("rain", "train", "coffee"),
                      n_windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Per-window totals of chosen words over the newest stored windows, ordered by true time."""
    per_window = trend(_recent(spark, tables_dir, "word", n_windows), "word", words)
    return per_window.select("window_end", hms_label(F.col("window_end")).alias("window_label"), "word", "frequency").orderBy(
        "window_end", "word"
    )


def legacy_tag_trend(spark: SparkSession, tables_dir: str, tags: tuple[str, ...] = ("#brightfest", "#launchday", "#tidewatch"),
                     n_windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Per-window totals of chosen hashtags over the newest stored windows."""
    return trend(_recent(spark, tables_dir, "tag", n_windows), "tag", tags).orderBy("window_end", "tag")


def legacy_word_age_distribution(spark: SparkSession, tables_dir: str, word: str = "rain",
                                 n_windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Total use of one word per age band over the newest stored windows."""
    return age_distribution(_recent(spark, tables_dir, "word", n_windows), word)


def legacy_next_words(spark: SparkSession, tables_dir: str, word: str = "morning", n_windows: int = DEFAULT_WINDOWS,
                      n: int = 10) -> DataFrame:
    """The ``n`` words that most often follow ``word`` in the newest stored bigram windows."""
    return followers(_recent(spark, tables_dir, "bigram", n_windows), word, n)


def import_legacy_counts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """All stored windows of all roots as one typed history, partitioned by window hour.

    Rows of different roots with the same kind, window and key are summed.  Lines that cannot be
    read are written beside the history with their path and reason.
    """
    lines = read_table(spark, tables_dir, "count_file_lines")
    merged = count_rows(lines).groupBy(*HISTORY_COLUMNS[:-1]).agg(F.sum("count").alias("count"))
    root = out_root or fresh_folder(spark, "legacy-import")
    write_history(merged, f"{root}/history")
    dropped_count_lines(lines).write.mode("errorifexists").parquet(f"{root}/dropped")
    return read_history(spark, f"{root}/history")


def compare_days(posts: DataFrame, earlier: DataFrame, stop: DataFrame) -> DataFrame:
    """Each word's and tag's share of its window beside its share of the window 24 hours earlier.

    ``earlier`` has counts in the history layout.  Only windows that both days have are compared, and only the posts
    in those are tokenized.  A share is NULL if nothing was counted that day, and ``lift``, the ratio of the shares, is
    NULL for a term that is new.
    """
    work_root(posts.sparkSession)
    key = ["kind", "window_end", "term"]
    kinds = F.col("kind").isin("word", "tag")
    stored = remove_stop_terms(earlier.where(kinds), stop, "term1")
    yesterday = stored.groupBy("kind", (F.col("window_end") + F.expr("INTERVAL 24 HOURS")).alias("window_end"), F.col("term1").alias("term")).agg(
        F.sum("count").alias("yesterday")).checkpoint()
    near = posts_of_windows(posts, yesterday.select("window_end").distinct())
    today = trend_window_counts(trend_occurrences(with_tokens(near), stop).where(kinds)).groupBy(
        "kind", "window_end", F.col("term1").alias("term")).agg(F.sum("count").alias("today"))
    both = today.unionByName(yesterday, allowMissingColumns=True).groupBy(*key).agg(F.sum("today").alias("today"), F.sum("yesterday").alias("yesterday"))
    window = Window.partitionBy("kind", "window_end")
    days = ["today", "yesterday"]
    # A day without any term of the window has no sum there.
    summed = both.withColumns({f"{d}_all": F.sum(d).over(window) for d in days}).where("today_all IS NOT NULL AND yesterday_all IS NOT NULL").fillna(0, days)
    shares = summed.withColumns({f"{d}_share": F.try_divide(F.col(d), F.col(f"{d}_all")) for d in days})
    return shares.select(*key, *days, "today_share", "yesterday_share", F.try_divide("today_share", "yesterday_share").alias("lift"))


def day_over_day_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's words and tags beside those that the older deployment counted 24 hours earlier."""
    t = TopicInputs(spark, tables_dir)
    return compare_days(t.posts, count_rows(t.table("count_file_lines")), t.stop)
