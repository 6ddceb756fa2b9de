"""Dashboard questions over the newest N windows of the topic's counts.

All of them read only the posts that can lie in the selected windows (a time filter placed before
tokenizing), and sums across windows use per-occurrence weights instead of building the windows,
so the cost follows the selected span, not the history.  An occurrence still counts once for every
selected window that holds it, as the per-window history would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import age_band, gender_label
from postpulse.functions.time import epoch_seconds
from postpulse.operators.ranking import global_top_k, top_k
from postpulse.operators.windows import latest_window_counts, latest_window_sums, within_latest_span
from postpulse.plans.inputs import TopicInputs
from postpulse.session import BROADCAST_ROW_LIMIT

# Defaults of the dashboard: the newest twelve 5-second windows before this time.
DEFAULT_AS_OF = "2026-05-04 20:00:00"
DEFAULT_WINDOWS = 12
KNOWN_GENDERS = ["f", "m", "o"]


def _recent_posts(t: TopicInputs, as_of_s: int, n_windows: int) -> DataFrame:
    return within_latest_span(t.posts, as_of_s, n_windows)


def _top_by_gender(occ: DataFrame, term_col: str, as_of_s: int, n_windows: int, n: int) -> DataFrame:
    sums = latest_window_sums(occ, ["gender", term_col], as_of_s, n_windows)
    best = top_k(sums, ["gender"], [F.desc("frequency"), F.asc(term_col)], n, rank_col=None)
    return best.select(gender_label(F.col("gender")).alias("gender"), term_col, "frequency")


def top_words_by_gender(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        n_windows: int = DEFAULT_WINDOWS, n: int = 10) -> DataFrame:
    """Top ``n`` words per known gender over the newest windows, ties by word."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    posts = _recent_posts(t, as_of_s, n_windows).where(F.col("gender").isin(KNOWN_GENDERS))
    return _top_by_gender(t.words(posts, keep=["ts", "gender"]), "word", as_of_s, n_windows, n)


def top_tags_by_gender(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                       n_windows: int = DEFAULT_WINDOWS, n: int = 10) -> DataFrame:
    """Top ``n`` hashtags per known gender over the newest windows, ties by tag."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    posts = _recent_posts(t, as_of_s, n_windows).where(F.col("gender").isin(KNOWN_GENDERS))
    return _top_by_gender(t.tags(posts, keep=["ts", "gender"]), "tag", as_of_s, n_windows, n)


def word_trend(spark: SparkSession, tables_dir: str, words: tuple[str, ...] = ("rain", "train", "coffee"),
               as_of: str = DEFAULT_AS_OF, n_windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Per-window totals of the chosen words (exact match) over the newest windows; no zero rows."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    occ = t.words(_recent_posts(t, as_of_s, n_windows), keep=["ts"]).where(F.col("word").isin(list(words)))
    return latest_window_counts(occ, ["word"], as_of_s, n_windows, count_col="frequency")


def tag_trend(spark: SparkSession, tables_dir: str, tags: tuple[str, ...] = ("#brightfest", "#launchday", "#tidewatch"),
              as_of: str = DEFAULT_AS_OF, n_windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Per-window totals of the chosen hashtags (exact, with '#') over the newest windows."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    occ = t.tags(_recent_posts(t, as_of_s, n_windows), keep=["ts"]).where(F.col("tag").isin(list(tags)))
    return latest_window_counts(occ, ["tag"], as_of_s, n_windows, count_col="frequency")


def tag_menu_trend(spark: SparkSession, tables_dir: str, board: str = "tag_menu",
                   as_of: str = DEFAULT_AS_OF, n_windows: int = DEFAULT_WINDOWS) -> DataFrame:
    """Per-window totals of a board's tag menu, entries matched exactly as stored."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    menu = t.watch_terms(board).select(F.col("term").alias("tag"))
    if menu.count() <= BROADCAST_ROW_LIMIT:
        menu = F.broadcast(menu)
    occ = t.tags(_recent_posts(t, as_of_s, n_windows), keep=["ts"]).join(menu, "tag", "left_semi")
    return latest_window_counts(occ, ["tag"], as_of_s, n_windows, count_col="frequency")


def word_age_distribution(spark: SparkSession, tables_dir: str, word: str = "coffee", as_of: str = DEFAULT_AS_OF,
                          n_windows: int = DEFAULT_WINDOWS, merge_bands: bool = True) -> DataFrame:
    """Total use of one word per age band over the newest windows (70 and over is its own NULL band).

    ``merge_bands=False`` keeps one row per raw age, labelled with its band, as a query grouping
    by the age column itself returns.
    """
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    occ = t.words(_recent_posts(t, as_of_s, n_windows), keep=["ts", "age"]).where(F.col("word") == word)
    occ = occ.withColumn("age_band", age_band(F.col("age")))
    keys = ["age_band"] if merge_bands else ["age_band", "age"]
    return latest_window_sums(occ, keys, as_of_s, n_windows).select("age_band", F.lit(word).alias("word"), "frequency")


def next_words(spark: SparkSession, tables_dir: str, word: str = "coffee", as_of: str = DEFAULT_AS_OF,
               n_windows: int = DEFAULT_WINDOWS, n: int = 10) -> DataFrame:
    """The ``n`` tokens that most often directly follow ``word`` over the newest windows."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    pairs = t.bigrams(_recent_posts(t, as_of_s, n_windows), keep=["ts"]).where(F.col("word1") == word)
    sums = latest_window_sums(pairs, ["word2"], as_of_s, n_windows)
    return global_top_k(sums, [F.desc("frequency"), F.asc("word2")], n).select("rank", "word2", "frequency")


def latest_window_top_words(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The bulletin board: the ``n`` most used words of the window ending at ``as_of``."""
    t = TopicInputs(spark, tables_dir)
    as_of_s = epoch_seconds(as_of)
    occ = t.words(_recent_posts(t, as_of_s, 1), keep=["ts"])
    sums = latest_window_sums(occ, ["word"], as_of_s, 1, out_col="count")
    return global_top_k(sums, [F.desc("count"), F.asc("word")], n).select("rank", "word", "count")
