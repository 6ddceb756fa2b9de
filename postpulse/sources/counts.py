"""Per-window count files an older deployment kept, and their typed form.

A window file lives at ``<root>/<kind>Split/-<window end, epoch ms>/part-00000`` with kind
``wordCount``, ``tagCount`` or ``bigram``; a snapshot at ``<root>/<kind>/part-00000`` has no window
time and is ignored.  Word and tag lines are ``term age gender count``, bigram lines
``word1 word2 count``, one space apart.

All three kinds share one long layout: ``kind, window_end, term1, term2, age, gender, count`` with
``term2`` set only for bigrams and ``age``, ``gender`` NULL for bigrams.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import full_match
from postpulse.sources.tables import LONGEST_FILE_AGE

HISTORY_COLUMNS = ["kind", "window_end", "term1", "term2", "age", "gender", "count"]
HISTORY_SCHEMA = "kind STRING, window_end TIMESTAMP, term1 STRING, term2 STRING, age INT, gender STRING, count BIGINT"
FILE_KINDS = {"wordCount": "word", "tagCount": "tag", "bigram": "bigram"}
WINDOW_FILE_PATTERN = r"/(wordCount|tagCount|bigram)Split/-([0-9]+)/part-00000\z"
INT_PATTERN = r"-?[0-9]+"


def _int_field(field, kind: str):
    return F.when(full_match(field, INT_PATTERN), field.try_cast(kind))


def parse_count_lines(lines: DataFrame, path_col: str = "file_path", line_col: str = "line") -> DataFrame:
    """Every line with its kind, window end, typed fields and ``reject_reason`` (NULL if kept).

    Snapshot and other non-window paths get the reason ``not_a_window_file``.
    """
    path = F.col(path_col)
    file_kind = F.regexp_extract(path, WINDOW_FILE_PATTERN, 1)
    millis = F.regexp_extract(path, WINDOW_FILE_PATTERN, 2)
    kind = F.when(file_kind == "wordCount", "word").when(file_kind == "tagCount", "tag").when(file_kind == "bigram", "bigram")
    window_end = F.timestamp_millis(millis.try_cast("long"))
    f = F.split(F.col(line_col), " ", -1)
    n = F.size(f)
    is_bigram = kind == "bigram"
    count = F.when(is_bigram, _int_field(F.get(f, 2), "long")).otherwise(_int_field(F.get(f, 3), "long"))
    age = F.when(~is_bigram, _int_field(F.get(f, 1), "int"))
    reason = (
        F.when(kind.isNull() | window_end.isNull(), "not_a_window_file")
        .when(is_bigram & (n != 3), "field_count")
        .when(~is_bigram & (n != 4), "field_count")
        .when(~is_bigram & age.isNull(), "bad_age")
        .when(count.isNull(), "bad_count")
    )
    return lines.select(
        path.alias("file_path"),
        F.col(line_col).alias("line"),
        kind.alias("kind"),
        window_end.alias("window_end"),
        F.get(f, 0).alias("term1"),
        F.when(is_bigram, F.get(f, 1)).alias("term2"),
        age.alias("age"),
        F.when(~is_bigram, F.get(f, 2)).alias("gender"),
        count.alias("count"),
        reason.alias("reject_reason"),
    )


def count_rows(lines: DataFrame) -> DataFrame:
    """Kept lines of window files in the long history layout (roots stay separate rows)."""
    parsed = parse_count_lines(lines)
    return parsed.where(F.col("reject_reason").isNull()).select("file_path", *HISTORY_COLUMNS)


def dropped_count_lines(lines: DataFrame) -> DataFrame:
    """Lines of window files that could not be read, with path and reason."""
    parsed = parse_count_lines(lines)
    return parsed.where(F.col("reject_reason").isNotNull() & (F.col("reject_reason") != "not_a_window_file")).select(
        "file_path", "line", F.col("reject_reason").alias("reason")
    )


def read_count_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Count file lines of stored text roots as ``file_path, line`` rows."""
    globs = [f"{r.rstrip('/')}/*/*/part-00000" for r in roots]
    return spark.read.text(globs).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def read_count_files_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New count files under ``root`` (or a glob of roots) as a stream of ``file_path, content``, one row per file.

    Spark's readers pass over files of zero bytes.
    """
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = spark.readStream.format("binaryFile").schema(schema).option("maxFileAge", LONGEST_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{root.rstrip('/')}/*/*/part-00000").select(F.col("path").alias("file_path"), "content")


def write_text_files(lines: DataFrame, out: str, placed: bool = False) -> int:
    """Write the rows ``file_path, line_no, line`` as one text file for each path under ``out``; returns the number of files.

    One task writes a file line by line under a hidden name beside its place and moves it there once it is whole.
    A task that is repeated puts the same lines in the same place, so files are never partial or doubled.  ``out`` is any
    place that Arrow's file systems can open, such as a local path or an ``hdfs://`` or ``s3a://`` address.  With ``placed``, the
    rows of each file already follow each other in one partition.
    """
    address = out.rstrip("/").replace("s3a://", "s3://")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(address)
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        for path, group in groupby(rows, itemgetter(0)):
            folder = f"{root}/{path}".rsplit("/", 1)[0]
            fs.create_dir(folder, recursive=True)
            unfinished = f"{folder}/_{uuid.uuid4().hex}"
            with fs.open_output_stream(unfinished, compression=None, buffer_size=1 << 20) as sink:
                for _, line in group:
                    sink.write(line.encode() + b"\n")
            fs.move(unfinished, f"{root}/{path}")
            yield pa.RecordBatch.from_pydict({"file_path": [path]})

    if not placed:
        lines = lines.repartition("file_path").sortWithinPartitions("file_path", "line_no")
    # The number goes along: it is what the lines are ordered by.
    return lines.select("file_path", "line", "line_no").mapInArrow(write, "file_path string").count()
