"""The post topic: record decoding, typed posts, rejected records and stream reading.

A topic record carries one post line in its payload.  Most payloads are UTF-8; older producers
wrote ISO-8859-1.  Parsing decodes as UTF-8 with replacement characters, so a Latin-1 letter never
forms part of a token; ``decode_payloads`` recovers the intended text where it is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import is_utf8, latin1_text, utf8_text
from postpulse.operators.parse import POST_COLUMNS, with_post_fields
from postpulse.sources.tables import LONGEST_FILE_AGE, FEED_RECORD_SCHEMA

RECORD_KEY = ["topic_name", "msg_partition", "msg_offset"]


def decode_payloads(records: DataFrame) -> DataFrame:
    """Text of every non-tombstone record: UTF-8 when the bytes are valid UTF-8, else ISO-8859-1."""
    ok = is_utf8(F.col("payload"))
    return records.where(F.col("payload").isNotNull()).select(
        *RECORD_KEY,
        F.when(ok, "utf-8").otherwise("iso-8859-1").alias("encoding"),
        F.when(ok, F.col("payload").cast("string")).otherwise(latin1_text(F.col("payload"))).alias("line"),
    )


def with_record_fields(records: DataFrame) -> DataFrame:
    """Records with ``raw_line`` (the payload as UTF-8 with replacements), the typed post fields
    and ``reject_reason``."""
    lines = records.withColumn("raw_line", utf8_text(F.col("payload")))
    return with_post_fields(lines, "raw_line")


def feed_posts(records: DataFrame) -> DataFrame:
    """Valid posts of topic records, one row per record (re-sent copies are separate rows)."""
    parsed = with_record_fields(records)
    return parsed.where(F.col("reject_reason").isNull()).select(*RECORD_KEY, "broker_ts", *POST_COLUMNS)


def rejected_records(records: DataFrame) -> DataFrame:
    """Every record that is not a valid post line, with the first rule it breaks."""
    parsed = with_record_fields(records)
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        *RECORD_KEY, F.col("reject_reason").alias("reason"), "raw_line"
    )


def read_topic_stream(
    spark: SparkSession,
    servers: str,
    topics: str,
    group_id: str,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to comma-separated topics and return records shaped like ``feed_records``.

    Needs the Kafka connector on the classpath.  ``group_id`` prefixes the consumer group; the
    streaming checkpoint, not the group, holds the offsets a restart resumes from.
    If the broker has dropped records that the job has not read, the job fails unless told to skip them.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .option("groupIdPrefix", group_id)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return kafka_records(reader.load())


def kafka_records(kafka: DataFrame) -> DataFrame:
    """Rename the Kafka source columns to the record layout used throughout the library."""
    return kafka.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("topic").alias("topic_name"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
        F.col("timestampType").alias("ts_type"),
    )


def read_record_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records landed as Parquet files in ``folder`` (for example by a topic archiver), as a stream."""
    reader = spark.readStream.schema(FEED_RECORD_SCHEMA).option("maxFileAge", LONGEST_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def publish_records(lines: DataFrame, topic: str, line_col: str = "line") -> DataFrame:
    """Topic records for post lines: one per line, unkeyed, value the line as UTF-8 bytes."""
    return lines.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col(line_col), "UTF-8").alias("value"),
    )


def write_to_topic(records: DataFrame, servers: str, checkpoint: str | None = None):
    """Send ``topic, key, value`` rows to Kafka: a batch write, or a stream when ``records`` is one."""
    if records.isStreaming:
        return (
            records.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    records.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
