"""The per-window count history and its latest snapshot, as Parquet tables.

The history is a table of numbered runs (``runs.py``) whose files are partitioned by ``kind`` and ``window_hour``
(``yyyyMMddHH``, UTC).  A run replaces the windows that it writes, so reruns, replays, upserts and a live job's batches
may follow in any order: the last one committed holds.

A stored row has the count of one window, or in ``counts`` those of up to ``BLOCK`` windows that follow each other, the first
ending at ``window_end``.  Windows overlap, so a term mostly lies in several at once, and far fewer rows are written.
Readers get one row for each window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import MICROS, floor_div, hour_key, ts_literal
from postpulse.operators.windows import BLOCK, WINDOW_SLIDE_S
from postpulse.session import small
from postpulse.sources import runs
from postpulse.sources.counts import HISTORY_COLUMNS, HISTORY_SCHEMA

PARTITION_COLUMNS = ["kind", "window_hour"]
PARTITION_SCHEMA = "kind STRING, window_hour STRING"
HISTORY_KEYS = ["kind", "term1", "term2", "age", "gender"]
_SUMS = [f"sum_{i}" for i in range(BLOCK)]
_STORED_SCHEMA = f"{HISTORY_SCHEMA}, window_hour STRING, counts ARRAY<BIGINT>"


def with_window_hour(counts: DataFrame) -> DataFrame:
    return counts.withColumn("window_hour", hour_key(F.col("window_end")))


def write_history(counts: DataFrame, path: str, files_per_hour: int | None = None, source: str | None = None, batch: int = 0,
                  ranges: runs.Ranges | None = None, as_of: int | None = None, marks: dict[str, int] | None = None) -> int | None:
    """Replace the windows present in ``counts`` in the history at ``path``; others are not written.

    Rows are gathered by kind and hour, and Spark splits large hours by size, so the number of files follows the
    data and not the number of tasks.  ``files_per_hour`` sets the most files of an hour instead.  The other arguments are
    those of ``runs.write_run``.
    """
    rows = gathered(with_window_hour(counts.select(*HISTORY_COLUMNS)), files_per_hour)
    return write_gathered(rows, path, source=source, batch=batch, ranges=ranges, as_of=as_of, marks=marks)


def gathered(rows: DataFrame, files_per_hour: int | None = None) -> DataFrame:
    """Stored rows brought together by kind and hour."""
    if files_per_hour:
        return rows.repartition(*PARTITION_COLUMNS, _bucket(F.lit(files_per_hour)))
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def _bucket(files: Column) -> Column:
    return F.pmod(F.xxhash64(*HISTORY_COLUMNS[1:-1]), files)


def write_gathered(rows: DataFrame, path: str, **run) -> int | None:
    """``write_history`` for stored rows that already lie together by kind and hour."""
    ordered = rows.sortWithinPartitions(*PARTITION_COLUMNS, "window_end")
    return runs.write_run(ordered, path, WINDOW_SLIDE_S, tuple(PARTITION_COLUMNS), listed=_held_windows if "counts" in rows.columns else None, **run)


def _held_windows(rows: DataFrame) -> DataFrame:
    """``window_end`` of the windows of stored rows, which are listed once for all rows that hold the same ones."""
    held = F.transform("counts", lambda n: F.when(n.isNotNull(), F.lit(1)))
    return list_windows(rows.select("window_end", F.lit(1).alias("count"), held.alias("counts")).distinct())


def pack_blocks(blocks: DataFrame) -> DataFrame:
    """The rows of ``windows.sum_blocks`` as stored rows, from the first window with a count on."""
    first = F.coalesce(*[F.when(F.col(c) > 0, F.lit(i)) for i, c in enumerate(_SUMS)])
    end = F.timestamp_seconds((F.col("block") * BLOCK + F.col("first")) * WINDOW_SLIDE_S)
    rows = blocks.withColumn("first", first).where("first IS NOT NULL").withColumn("window_end", end)
    counts = F.slice(F.array(*[F.when(F.col(c) > 0, F.col(c)) for c in _SUMS]), F.col("first") + 1, BLOCK)
    return with_window_hour(rows.select("window_end", *HISTORY_KEYS, F.lit(None).cast("bigint").alias("count"), counts.alias("counts")))


def keep_sums(blocks: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``windows.sum_blocks`` with the sums of those windows whose slot is ``wanted``."""
    held = [F.when(wanted(F.col("block") * BLOCK + i), F.col(c)).alias(c) for i, c in enumerate(_SUMS)]
    return blocks.select("block", *HISTORY_KEYS, *held)


def within_windows(blocks: DataFrame, only: DataFrame) -> DataFrame:
    """Rows of ``windows.sum_blocks`` with the sums of the windows in ``only.window_end`` and without others."""
    end = runs.slot(F.col("window_end"), WINDOW_SLIDE_S)
    places = F.collect_set(F.pmod(end, F.lit(BLOCK)).cast("int")).alias("places")
    wanted = only.groupBy(floor_div(end, BLOCK).alias("block")).agg(places)
    held = [F.when(F.array_contains("places", i), F.col(c)).alias(c) for i, c in enumerate(_SUMS)]
    return blocks.join(small(wanted), "block").select("block", *HISTORY_KEYS, *held)


def current_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The history as rows of ``windows.sum_blocks``; a key may have several rows in a block."""
    end = runs.slot(F.col("window_end"), WINDOW_SLIDE_S)
    place = F.pmod(end, F.lit(BLOCK)).cast("int")
    held = [F.coalesce(F.get("counts", i - F.col("place")), F.when(F.col("place") == i, F.col("count"))).alias(c) for i, c in enumerate(_SUMS)]
    return stored_rows(spark, path).withColumn("place", place).select(floor_div(end, BLOCK).alias("block"), *HISTORY_KEYS, *held)


def stored_rows(spark: SparkSession, path: str) -> DataFrame:
    """The current rows as they are stored; ``list_windows`` gives those of ``read_history``."""
    return runs.read_runs(spark, path, _STORED_SCHEMA, WINDOW_SLIDE_S, listed=list_windows, as_stored=True)


def list_windows(rows: DataFrame) -> DataFrame:
    """One row for each window of stored rows."""
    each = F.posexplode(F.coalesce("counts", F.array("count"))).alias("place", "each")
    rest = [c for c in rows.columns if c not in ("window_end", "count", "counts")]
    end = F.timestamp_micros(F.unix_micros("window_end") + F.col("place") * (WINDOW_SLIDE_S * MICROS))
    listed = rows.select(*rest, "window_end", F.col("counts").isNull().alias("single"), each).where("single OR each IS NOT NULL")
    return listed.select(*rest, end.alias("window_end"), F.col("each").alias("count"))


def current_rows(spark: SparkSession, path: str, span: tuple[int, int] | None = None) -> DataFrame:
    """The history's rows with ``window_hour``; filters on it and on ``kind`` prune partitions.

    With ``span``, two times in epoch seconds, runs without a window end between them are not even listed.
    """
    def listed(rows: DataFrame) -> DataFrame:
        if span:
            # Files are sorted by the first window of their rows, so most of an hour is passed over.
            rows = rows.where(F.col("window_end").between(ts_literal(span[0] - BLOCK * WINDOW_SLIDE_S), ts_literal(span[1])))
        return list_windows(rows)

    return runs.read_runs(spark, path, _STORED_SCHEMA, WINDOW_SLIDE_S, span, listed).select(*HISTORY_COLUMNS, "window_hour")


def read_history(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """The history rows (partition columns dropped); a ``kind`` filter prunes partitions."""
    df = current_rows(spark, path)
    if kind:
        df = df.where(F.col("kind") == kind)
    return df.select(*HISTORY_COLUMNS)


def write_latest(counts: DataFrame, path: str) -> None:
    """Overwrite the latest snapshot of every kind present in ``counts`` with its newest window;
    kinds absent from ``counts`` keep their snapshot."""
    # At most one row per kind (three kinds): a bounded broadcast.
    newest = counts.groupBy("kind").agg(F.max("window_end").alias("window_end"))
    write_snapshots(counts.join(F.broadcast(newest), ["kind", "window_end"], "left_semi"), path)


def write_snapshots(latest: DataFrame, path: str) -> None:
    """Overwrite the snapshots of the kinds in ``latest``, which has one window for each."""
    (
        latest.select(*HISTORY_COLUMNS).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy("kind").parquet(path)
    )


def history_files(spark: SparkSession, path: str) -> DataFrame:
    """``kind, window_hour, file, bytes`` of every file of a run that holds current rows."""
    return runs.run_files(spark, path, PARTITION_SCHEMA).select(*PARTITION_COLUMNS, "file", "bytes")


def superseded_files(spark: SparkSession, path: str) -> DataFrame:
    """``file``: those of runs without a current row, which may be deleted once no reader uses them and no write is under way."""
    return runs.run_files(spark, path, PARTITION_SCHEMA, current=False).select("file")


def compact_history(spark: SparkSession, path: str, target_file_bytes: int = 256 * 1024 * 1024) -> None:
    """Rewrite the hours that have more files than their size needs, or far larger ones, rows unchanged.

    Each kind of such an hour gets at most ``ceil(bytes / target_file_bytes)`` files, so a small hour becomes one file
    and a large one is still written by several tasks.  Windows that other writers replace in the meantime keep
    what those wrote.  The log is shortened as well, so run this about once an hour beside a live job.
    """
    as_of = runs.newest_run(spark, path)
    wanted = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / target_file_bytes)).cast("int")
    sizes = history_files(spark, path).groupBy(*PARTITION_COLUMNS).agg(
        wanted.alias("files"), ((F.count("*") > wanted) | (F.max("bytes") > 2 * target_file_bytes)).alias("due")
    ).checkpoint()
    # A window's kinds change runs together, so an hour is rewritten with all its kinds.
    hours = sizes.where("due").select("window_hour").distinct()
    if not hours.isEmpty():
        plan = sizes.join(hours, "window_hour", "left_semi").select(*PARTITION_COLUMNS, "files")
        rows = stored_rows(spark, path).join(small(plan), PARTITION_COLUMNS).repartition(*PARTITION_COLUMNS, _bucket(F.col("files")))
        write_gathered(rows.drop("files"), path, as_of=as_of)
    runs.shorten_log(spark, path)
