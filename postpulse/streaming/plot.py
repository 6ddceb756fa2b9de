"""A live plot fed from stored count files: a point for each watched term as soon as a window's files appear."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.operators.windows import WINDOW_SLIDE_S
from postpulse.sources.counts import parse_count_lines
from postpulse.sources.runs import write_run
from postpulse.streaming.jobs import start, watch_rows
from postpulse.streaming.parts import add_part, read_parts

_POINTS = "window_end TIMESTAMP, term STRING, count BIGINT"


def file_points(files: DataFrame, watch: DataFrame) -> DataFrame:
    """``window_end, term, count`` of the watched terms in word and tag files.

    A row with a NULL term stands for each window that has a file, even one without a readable line.
    """
    lines = files.select("file_path", F.explode(F.split(F.coalesce(F.col("content").cast("string"), F.lit("")), "\n")).alias("line"))
    parsed = parse_count_lines(lines).where(F.col("kind").isin("word", "tag") & F.col("window_end").isNotNull())
    watched = watch.select("term").distinct()
    counted = parsed.where("reject_reason IS NULL").join(watched, parsed["term1"] == watched["term"]).select("window_end", "term", "count")
    windows = parsed.select("window_end", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("count")).distinct()
    return counted.groupBy("window_end", "term").agg(F.sum("count").alias("count")).unionByName(windows)


def write_points(files: DataFrame, watch: DataFrame, query_id: str, batch_id: int, out_root: str) -> None:
    """Add a batch of files to the series: their windows are summed again from all files so far."""
    spark = files.sparkSession
    add_part(file_points(files, watch), f"{out_root}/points", F.col("window_end"), query_id, batch_id)
    named = F.regexp_extract("file_path", r"Split/-([0-9]+)/", 1).try_cast("long")
    oldest, newest = files.agg(F.min(named), F.max(named)).first()
    if oldest is None:
        return
    points = read_parts(spark, f"{out_root}/points", _POINTS, oldest // 1000, newest // 1000).groupBy("window_end", "term").agg(F.sum("count").alias("count"))
    write_run(watch_rows(points.checkpoint(), watch), f"{out_root}/series", WINDOW_SLIDE_S, source=query_id, batch=batch_id)


def start_watch_plot(files: DataFrame, watch: DataFrame, out_root: str, checkpoint: str, trigger: str | None = "10 seconds",
                     available_now: bool = False) -> StreamingQuery:
    """Follow a stream of count files (``read_count_files_stream``) and keep the watched terms' series under ``out_root``.

    ``jobs.read_watch_series`` reads it: one row for each term and window that has a word or tag file, zeros included.
    Files may arrive in any order and from any number of writers; none counts twice.
    """
    return start(files, lambda df, *batch: write_points(df, watch, *batch, out_root), checkpoint, trigger, available_now, "watch_plot")
