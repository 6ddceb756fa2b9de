"""Rolled post log files: reading them (batch or as a stream of new files) and writing them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import utc_wall_clock
from postpulse.sources.tables import LONGEST_FILE_AGE

# Characters that would break a five-field line: tabs and line breaks inside a field.
FIELD_BREAKS = r"[\t\n\r]+"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of log files under ``path`` as ``file_path, line`` rows."""
    return spark.read.text(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New log files under ``path`` as a stream of ``file_path, line`` rows.

    A file source sees whole new files, not appends, so logs must be rolled into new files.
    Files are taken oldest first by modification time.  Files of a host that was offline for long
    are read too, however much older than the newest file they are.
    """
    reader = spark.readStream.format("text").option("maxFileAge", LONGEST_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def _field(col: Column) -> Column:
    return F.coalesce(F.regexp_replace(col.cast("string"), FIELD_BREAKS, " "), F.lit(""))


def post_log_lines(posts: DataFrame) -> DataFrame:
    """Add ``line``: ts as ``yyyy-MM-dd HH:mm:ss`` (UTC), user, text, age and gender joined by
    single tabs, with tabs and line breaks inside fields turned into spaces."""
    ts = F.date_format(utc_wall_clock(F.col("ts")), "yyyy-MM-dd HH:mm:ss")
    line = F.concat_ws("\t", ts, _field(F.col("user_name")), _field(F.col("text")), _field(F.col("age")), _field(F.col("gender")))
    return posts.withColumn("line", line)


def write_post_log(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write post lines as UTF-8 text files into the new folder ``path`` (an existing one is an
    error, never replaced)."""
    lines.select(line_col).write.mode("errorifexists").text(path)
