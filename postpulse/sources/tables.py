"""Fixed schemas of the raw inputs and a reader that never infers them.

Schemas are positional and fixed: a reader that guessed types from the data would turn a column
of odd values into a different type from run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# One record of the post topic, as a consumer reads it.
FEED_RECORD_SCHEMA = (
    "msg_offset BIGINT, msg_partition INT, topic_name STRING, msg_key BINARY, payload BINARY, "
    "broker_ts TIMESTAMP, ts_type INT"
)
# One line of a rolled post log file.
LOG_LINE_SCHEMA = "file_path STRING, line STRING"
# One line of the quoted archive export.
ARCHIVE_LINE_SCHEMA = "source_file STRING, line STRING"
# One line of a stored per-window count file.
COUNT_FILE_LINE_SCHEMA = "file_path STRING, line STRING"
# One line of the stop-word file.
STOP_ENTRY_SCHEMA = "entry STRING"
# A term followed by a dashboard or live plot.
WATCH_TERM_SCHEMA = "watch_id BIGINT, board STRING, term STRING, added_at TIMESTAMP"

SCHEMAS = {
    "feed_records": FEED_RECORD_SCHEMA,
    "log_lines": LOG_LINE_SCHEMA,
    "archive_lines": ARCHIVE_LINE_SCHEMA,
    "count_file_lines": COUNT_FILE_LINE_SCHEMA,
    "stop_entries": STOP_ENTRY_SCHEMA,
    "watch_terms": WATCH_TERM_SCHEMA,
}


# File streams skip files older than this, counted back from the newest file.
LONGEST_FILE_AGE = "36500d"


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


# Tables whose rows carry the heavy per-row work (decoding, parsing, tokenizing).
ROW_TABLES = {"feed_records", "log_lines", "archive_lines", "count_file_lines"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its fixed schema."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return spread_small_scan(df) if name in ROW_TABLES else df


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer splits than the cluster has task slots.

    A large table already arrives in many splits and is left alone, so no shuffle is added
    there; a table stored as one small file would otherwise run every step up to the first
    shuffle in a single task.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
