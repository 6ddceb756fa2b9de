"""Dashboard reports over per-window count rows in the long history layout
(``kind, window_end, term1, term2, age, gender, count``).

The same functions answer the questions over the stored count files of the older deployment
(``legacy.py``) and over the Parquet history this library writes (``history_*`` below).  Reading
the history lists only runs with a selected window, and of these the hours that hold one.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import age_band, gender_label
from postpulse.functions.time import epoch_seconds, hms_label, ts_literal
from postpulse.operators.ranking import global_top_k, top_k
from postpulse.sources.counts import HISTORY_COLUMNS
from postpulse.sources.history import current_rows

SLIDE_S = 5
KNOWN_GENDERS = ["f", "m", "o"]


def top_by_gender(rows: DataFrame, name: str, n: int) -> DataFrame:
    """Top ``n`` terms per known gender by summed count, ties by term: ``gender, <name>, frequency``."""
    known = rows.where(F.col("gender").isin(KNOWN_GENDERS))
    sums = known.groupBy("gender", F.col("term1").alias(name)).agg(F.sum("count").alias("frequency"))
    best = top_k(sums, ["gender"], [F.desc("frequency"), F.asc(name)], n, rank_col=None)
    return best.select(gender_label(F.col("gender")).alias("gender"), name, "frequency")


def trend(rows: DataFrame, name: str, terms: tuple[str, ...]) -> DataFrame:
    """Per-window totals of the chosen terms (exact match); no zero rows."""
    chosen = rows.where(F.col("term1").isin(list(terms)))
    return chosen.groupBy("window_end", F.col("term1").alias(name)).agg(F.sum("count").alias("frequency")).where(
        F.col("frequency") > 0
    )


def age_distribution(rows: DataFrame, word: str) -> DataFrame:
    """Total use of one word per age band (70 and over is the NULL band)."""
    chosen = rows.where(F.col("term1") == word)
    return chosen.groupBy(age_band(F.col("age")).alias("age_band")).agg(F.sum("count").alias("frequency")).where(
        F.col("frequency") > 0
    ).select("age_band", F.lit(word).alias("word"), "frequency")


def followers(rows: DataFrame, word: str, n: int) -> DataFrame:
    """The ``n`` second words most often following ``word``: ``rank, word2, frequency``."""
    chosen = rows.where(F.col("term1") == word)
    sums = chosen.groupBy(F.col("term2").alias("word2")).agg(F.sum("count").alias("frequency"))
    return global_top_k(sums, [F.desc("frequency"), F.asc("word2")], n).select("rank", "word2", "frequency")


def _hours(first_end_s: int, last_end_s: int) -> list[str]:
    """``yyyyMMddHH`` keys of the hours holding window ends in ``[first, last]``."""
    starts = range(first_end_s - first_end_s % 3600, last_end_s + 1, 3600)
    return [datetime.fromtimestamp(s, tz=timezone.utc).strftime("%Y%m%d%H") for s in starts]


def recent_history(spark: SparkSession, history_path: str, kind: str, as_of: str, n_windows: int,
                   slide_s: int = SLIDE_S) -> DataFrame:
    """History rows of one kind for the windows ending in ``(as_of - n*slide, as_of]``; only the
    kind's partitions of the hours holding those windows are read."""
    as_of_s = epoch_seconds(as_of)
    last = (as_of_s // slide_s) * slide_s
    first = last - (n_windows - 1) * slide_s
    return current_rows(spark, history_path, (first, last)).where(
        (F.col("kind") == kind)
        & F.col("window_hour").isin(_hours(first, last))
        & (F.col("window_end") > ts_literal(as_of_s - n_windows * slide_s))
        & (F.col("window_end") <= ts_literal(as_of_s))
    ).select(*HISTORY_COLUMNS)


def history_top_words_by_gender(spark: SparkSession, history_path: str, as_of: str, n_windows: int = 12,
                                n: int = 10) -> DataFrame:
    """Top words per known gender over the newest windows of the written history."""
    return top_by_gender(recent_history(spark, history_path, "word", as_of, n_windows), "word", n)


def history_top_tags_by_gender(spark: SparkSession, history_path: str, as_of: str, n_windows: int = 12,
                               n: int = 10) -> DataFrame:
    """Top hashtags per known gender over the newest windows of the written history."""
    return top_by_gender(recent_history(spark, history_path, "tag", as_of, n_windows), "tag", n)


def history_word_trend(spark: SparkSession, history_path: str, words: tuple[str, ...], as_of: str,
                       n_windows: int = 12) -> DataFrame:
    """Per-window totals of chosen words from the written history."""
    return trend(recent_history(spark, history_path, "word", as_of, n_windows), "word", words)


def history_tag_trend(spark: SparkSession, history_path: str, tags: tuple[str, ...], as_of: str,
                      n_windows: int = 12) -> DataFrame:
    """Per-window totals of chosen hashtags from the written history."""
    return trend(recent_history(spark, history_path, "tag", as_of, n_windows), "tag", tags)


def history_word_age_distribution(spark: SparkSession, history_path: str, word: str, as_of: str,
                                  n_windows: int = 12) -> DataFrame:
    """Use of one word per age band over the newest windows of the written history."""
    return age_distribution(recent_history(spark, history_path, "word", as_of, n_windows), word)


def history_next_words(spark: SparkSession, history_path: str, word: str, as_of: str, n_windows: int = 12,
                       n: int = 10) -> DataFrame:
    """Most frequent followers of a word over the newest windows of the written history."""
    return followers(recent_history(spark, history_path, "bigram", as_of, n_windows), word, n)


VIEW_COLUMNS = {
    "wordCount": ("word", {"term1": "word", "age": "age", "gender": "gender"}),
    "tagCount": ("tag", {"term1": "tag", "age": "age", "gender": "gender"}),
    "bigram": ("bigram", {"term1": "word1", "term2": "word2"}),
}


def register_recent_views(spark: SparkSession, history_path: str, as_of: str, n_windows: int = 12) -> None:
    """One temporary view per kind over the newest windows, for a dashboard's own queries."""
    for view, (kind, names) in VIEW_COLUMNS.items():
        rows = recent_history(spark, history_path, kind, as_of, n_windows)
        columns = [F.col(c).alias(name) for c, name in names.items()]
        rows.select(hms_label(F.col("window_end")).alias("fileIndex"), "window_end", *columns, "count").createOrReplaceTempView(view)


def refresh_dashboard(spark: SparkSession, history_path: str, as_of: str, n_windows: int = 12,
                      words: tuple[str, ...] = ("rain", "train", "coffee"),
                      tags: tuple[str, ...] = ("#brightfest", "#launchday", "#tidewatch"),
                      word: str = "coffee") -> DataFrame:
    """The rows of all six charts, ``chart, window_end, series, term, frequency``, and the three views.

    ``word`` is that of the age chart and of the next words.  Charts and views read the newest windows of a written history, that of a batch run or of the live job.
    """
    register_recent_views(spark, history_path, as_of, n_windows)
    at = (spark, history_path)
    charts = {
        "top_words_by_gender": (history_top_words_by_gender(*at, as_of, n_windows), None, "gender", "word"),
        "word_trend": (history_word_trend(*at, words, as_of, n_windows), "window_end", None, "word"),
        "word_age_distribution": (history_word_age_distribution(*at, word, as_of, n_windows), None, "age_band", "word"),
        "tag_trend": (history_tag_trend(*at, tags, as_of, n_windows), "window_end", None, "tag"),
        "top_tags_by_gender": (history_top_tags_by_gender(*at, as_of, n_windows), None, "gender", "tag"),
        "next_words": (history_next_words(*at, word, as_of, n_windows), None, None, "word2"),
    }

    def column(name: str | None, kind: str):
        return F.col(name) if name else F.lit(None).cast(kind)

    return reduce(DataFrame.union, [
        rows.select(F.lit(chart).alias("chart"), column(end, "timestamp").alias("window_end"), column(series, "string").alias("series"),
                    F.col(term).alias("term"), "frequency")
        for chart, (rows, end, series, term) in charts.items()
    ])
