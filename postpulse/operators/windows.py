"""Sliding-window counts and selections of the newest windows.

Streams group by ``F.window`` (the watermark needs it).  Batches keep one row for each key and block of neighbouring
windows, with a count for each window of the block.  Every occurrence lies in one or two blocks instead of a dozen
windows, and a partial (map-side) aggregate absorbs hot keys such as a heavily used tag.

Sums over the newest N windows do not need the expansion at all: ``latest_windows_weight`` gives
each occurrence the number of selected windows holding it, and summing weights equals summing the
per-window counts.  Posts outside the selected span are filtered out before tokenizing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.time import floor_div, hms_label, latest_windows_span, latest_windows_weight, pane_end, pane_index, ts_literal

WINDOW_SIZE_S = 60
WINDOW_SLIDE_S = 5
# Windows that are counted side by side in one row.
BLOCK = 12
# Blocks whose rows are shuffled together if keys are many: ten minutes.
_SPAN = 10


def interval(seconds: int) -> str:
    return f"{seconds} seconds"


def with_window_end(df: DataFrame, ts_col: str = "ts", size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """One row per input row and window holding it, with ``window_end``."""
    w = F.window(ts_col, interval(size_s), interval(slide_s))
    return df.withColumn("window", w).withColumn("window_end", F.col("window.end")).drop("window")


def window_counts(
    occurrences: DataFrame,
    keys: list[str],
    ts_col: str = "ts",
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    count_col: str = "count",
    many_keys: bool = False,
    tasks: int = 0,
) -> DataFrame:
    """Occurrences per sliding window and key: ``window_end, *keys, count``.

    A stream groups by ``F.window`` so that the watermark can close windows.  A batch uses ``sum_slides``, which ``many_keys``
    and ``tasks`` are for; both give the same windows.
    """
    if occurrences.isStreaming:
        w = F.window(ts_col, interval(size_s), interval(slide_s))
        return (
            occurrences.groupBy(w.alias("window"), *keys)
            .agg(F.count(F.lit(1)).alias(count_col))
            .select(F.col("window.end").alias("window_end"), *keys, count_col)
        )
    slides = occurrences.select(pane_index(F.col(ts_col), slide_s).alias("slide"), *keys, F.lit(1).alias(count_col))
    return sum_slides(slides, keys, size_s, slide_s, count_col, many_keys, tasks).select(
        F.timestamp_seconds(F.col("end_index") * slide_s).alias("window_end"), *keys, count_col
    )


def sum_slides(slides: DataFrame, keys: list[str], size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S,
               count_col: str = "count", many_keys: bool = False, tasks: int = 0) -> DataFrame:
    """Sum the positive counts of slides over the windows that hold them: ``end_index, *keys, count``.

    A slide may have any number of rows for a key.  Windows are only listed after the sums are made.
    """
    blocks = sum_blocks(slides, keys, size_s, slide_s, count_col, many_keys, tasks)
    each = F.posexplode(F.array(*[f"sum_{i}" for i in range(BLOCK)])).alias("place", count_col)
    return blocks.select("block", *keys, each).where(F.col(count_col) > 0).select(
        (F.col("block") * BLOCK + F.col("place")).alias("end_index"), *keys, count_col
    )


def sum_blocks(slides: DataFrame, keys: list[str], size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S,
               count_col: str = "count", many_keys: bool = False, tasks: int = 0) -> DataFrame:
    """``block, *keys, sum_0, sum_1, ...``: the sums of the windows ending at ``block * BLOCK``, one slide later and so on.

    Partial sums absorb keys that a large part of all rows have.  With ``many_keys`` most keys are too rare for that, and
    partial sums would only be wider than the rows: then the rows themselves are shuffled, by key and span of time.  A task's sums take
    far more memory than its shuffled rows, so for a large input ``tasks`` sets how many tasks share them.
    """
    if size_s % slide_s:
        raise ValueError("window size must be a whole number of slides")
    slide = F.col("slide")
    last = slide + size_s // slide_s
    first_block, last_block = floor_div(slide + 1, BLOCK), floor_div(last, BLOCK)
    groups = ["block", *keys]
    if many_keys:
        span = F.explode(F.sequence(floor_div(slide + 1, BLOCK * _SPAN), floor_div(last, BLOCK * _SPAN)))
        slides = slides.withColumn("span", span).repartition(*([tasks] if tasks else []), "span", *keys)
        first_block = F.greatest(first_block, F.col("span") * _SPAN)
        last_block = F.least(last_block, F.col("span") * _SPAN + _SPAN - 1)
        groups = ["span", *groups]
    placed = slides.withColumn("block", F.explode(F.sequence(first_block, last_block)))
    ends = [F.col("block") * BLOCK + i for i in range(BLOCK)]
    sums = [F.sum(F.when((slide < end) & (end <= last), F.col(count_col)).otherwise(0)).alias(f"sum_{i}") for i, end in enumerate(ends)]
    return placed.groupBy(*groups).agg(*sums).select("block", *keys, *[f"sum_{i}" for i in range(BLOCK)])


def window_end_indexes(slide: Column, size_s: int, slide_s: int) -> Column:
    """The indexes ``window_end / slide`` of the windows that hold a slide."""
    if size_s % slide_s:
        raise ValueError("window size must be a whole number of slides")
    return F.sequence(slide + 1, slide + size_s // slide_s)


def with_window_end_index(df: DataFrame, ts_col: str = "ts", size_s: int = WINDOW_SIZE_S,
                          slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """One row per input row and window holding it, with ``end_index = window_end / slide``."""
    return df.withColumn("end_index", F.explode(window_end_indexes(pane_index(F.col(ts_col), slide_s), size_s, slide_s)))


def within_latest_span(df: DataFrame, as_of_s: int, n_windows: int, ts_col: str = "ts",
                       size_s: int = WINDOW_SIZE_S, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Rows whose time can lie in one of the newest ``n_windows`` windows ending by ``as_of``."""
    lo, hi = latest_windows_span(as_of_s, n_windows, size_s, slide_s)
    t = F.col(ts_col)
    return df.where((t >= ts_literal(lo)) & (t < ts_literal(hi)))


def select_latest_windows(counts: DataFrame, as_of_s: int, n_windows: int, slide_s: int = WINDOW_SLIDE_S) -> DataFrame:
    """Rows of windows ending on the grid in ``(as_of - n*slide, as_of]``."""
    e = F.col("window_end")
    return counts.where((e > ts_literal(as_of_s - n_windows * slide_s)) & (e <= ts_literal(as_of_s)))


def latest_window_sums(
    occurrences: DataFrame,
    keys: list[str],
    as_of_s: int,
    n_windows: int,
    ts_col: str = "ts",
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    out_col: str = "frequency",
) -> DataFrame:
    """Per key, the sum of its per-window counts over the newest ``n_windows`` windows.

    An occurrence counts once for every selected window holding it.
    """
    weight = latest_windows_weight(F.col(ts_col), as_of_s, n_windows, size_s, slide_s)
    return (
        within_latest_span(occurrences, as_of_s, n_windows, ts_col, size_s, slide_s)
        .groupBy(*keys)
        .agg(F.sum(weight).cast("long").alias(out_col))
        .where(F.col(out_col) > 0)
    )


def latest_window_counts(
    occurrences: DataFrame,
    keys: list[str],
    as_of_s: int,
    n_windows: int,
    ts_col: str = "ts",
    size_s: int = WINDOW_SIZE_S,
    slide_s: int = WINDOW_SLIDE_S,
    count_col: str = "count",
) -> DataFrame:
    """Per-window counts of the newest ``n_windows`` windows only, from occurrences."""
    recent = within_latest_span(occurrences, as_of_s, n_windows, ts_col, size_s, slide_s)
    return select_latest_windows(window_counts(recent, keys, ts_col, size_s, slide_s, count_col), as_of_s, n_windows, slide_s)


def tumbling_counts(occurrences: DataFrame, keys: list[str], seconds: int = 60, ts_col: str = "ts",
                    end_col: str = "minute_end", count_col: str = "count") -> DataFrame:
    """Occurrences per non-overlapping window ``[m, m + seconds)``, labelled by its end."""
    return occurrences.groupBy(pane_end(F.col(ts_col), seconds).alias(end_col), *keys).agg(
        F.count(F.lit(1)).alias(count_col)
    )


def with_window_label(counts: DataFrame, end_col: str = "window_end") -> DataFrame:
    """Add ``window_label``: the window end as ``HH:mm:ss`` UTC, for display only (it repeats
    every day, so order and group by the end itself)."""
    return counts.withColumn("window_label", hms_label(F.col(end_col)))


def sort_by_frequency(counts: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Each window's rows by count descending, ties by the keys ascending (a range-partitioned
    global sort, so no single task holds everything)."""
    return counts.orderBy("window_end", F.desc(count_col), *keys)


def sort_bigrams(bigrams: DataFrame) -> DataFrame:
    """Each window's pairs by first word, then second word."""
    return bigrams.orderBy("window_end", "word1", "word2")
