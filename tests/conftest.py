"""Shared fixtures: one local Spark session, the folder of stored tables, and small table builders."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession

from postpulse.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("postpulse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def utc(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """Write the given rows as ``<name>.parquet`` tables in a new folder; missing tables are empty."""
    folder = tempfile.mkdtemp(prefix="postpulse-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def feed_rows(lines: list[str | bytes | None], start: str = "2024-01-01 00:00:00") -> list[tuple]:
    """Topic records carrying the given payloads, one partition, broker time one second apart."""
    base = utc(start).timestamp()
    rows = []
    for i, line in enumerate(lines):
        payload = line.encode("utf-8") if isinstance(line, str) else line
        ts = datetime.fromtimestamp(base + i, tz=timezone.utc)
        rows.append((i, 0, "posts.live", None, payload, ts, 0))
    return rows


def post_line(ts: str, user: str, text: str, age: int | str, gender: str) -> str:
    return "\t".join([ts, user, text, str(age), gender])
