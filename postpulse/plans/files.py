"""Jobs over the rolled post logs and the archive export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.time import epoch_seconds
from postpulse.operators.demographics import with_demographics, with_squeezed_time
from postpulse.operators.parse import parse_post_lines
from postpulse.session import fresh_folder
from postpulse.sources.archive import archive_posts
from postpulse.sources.logs import post_log_lines, write_post_log
from postpulse.sources.tables import read_table

REPLAY_START = "2026-05-04 17:00:00"


def parse_log_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid post lines of the rolled logs as typed posts; repeated lines stay repeated."""
    lines = read_table(spark, tables_dir, "log_lines")
    return parse_post_lines(lines).select("file_path", "ts", "user_name", "text", "age", "gender")


def dedupe_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines with the copies a restarted reader emitted removed (exact comparison)."""
    return read_table(spark, tables_dir, "log_lines").distinct()


def read_archive_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User name and text of every archive line with at least six pieces."""
    return archive_posts(read_table(spark, tables_dir, "archive_lines"))


def archive_to_post_log(spark: SparkSession, tables_dir: str, start: str = REPLAY_START, span_s: int = 3600,
                        seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Archive posts as five-field post log lines with repeatable made-up age and gender and post
    times squeezed into ``[start, start + span_s)``; the lines are written as UTF-8 text files."""
    lines = read_table(spark, tables_dir, "archive_lines")
    posts = archive_posts(lines, keep=["source_file", "line"])
    posts = with_demographics(posts, ["source_file", "line"], seed)
    posts = with_squeezed_time(posts, ["source_file", "line"], epoch_seconds(start), span_s, seed)
    logged = post_log_lines(posts)
    out = out_dir or fresh_folder(spark, "post-log")
    write_post_log(logged, out)
    return logged.select("user_name", "text", "age", "gender", "ts", "line")
