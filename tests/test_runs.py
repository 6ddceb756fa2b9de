"""The commit log of the history: order of writers, replays, failed runs, compaction and cost after many runs."""

from __future__ import annotations

import json
import os
import tempfile
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from postpulse.sources.counts import HISTORY_SCHEMA
from postpulse.sources.history import  read_history, superseded_files, write_history

NOON = 1_704_110_400


def _counts(spark, windows: dict[int, int]):
    """History rows made up for the test: one word in each window, given by its place after noon."""
    rows = [("word", datetime.fromtimestamp(NOON + 5 * i, tz=timezone.utc), "w", None, 30, "f", n) for i, n in windows.items()]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def _stored(spark, path) -> dict[int, int]:
    rows = read_history(spark, path).select((F.unix_seconds("window_end") - NOON) / 5, "count").collect()
    assert len(rows) == len({r[0] for r in rows})
    return {int(r[0]): r[1] for r in rows}


@pytest.fixture
def path():
    return f"{tempfile.mkdtemp(prefix='postpulse-runs-')}/history"


def test_a_new_checkpoint_keeps_the_old_windows(spark, path):
    write_history(_counts(spark, {0: 1}), path, source="first", batch=0)
    write_history(_counts(spark, {6: 2}), path, source="second", batch=0)
    assert _stored(spark, path) == {0: 1, 6: 2}


def test_the_last_writer_of_a_window_holds(spark, path):
    write_history(_counts(spark, {0: 3, 1: 1}), path)
    write_history(_counts(spark, {0: 9}), path, source="stream", batch=0)
    assert _stored(spark, path) == {0: 9, 1: 1}
    write_history(_counts(spark, {0: 10}), path)
    assert _stored(spark, path) == {0: 10, 1: 1}


def test_a_replayed_batch_does_not_undo_a_correction(spark, path):
    assert write_history(_counts(spark, {0: 1}), path, source="stream", batch=7) == 1
    write_history(_counts(spark, {0: 5}), path)
    assert write_history(_counts(spark, {0: 1}), path, source="stream", batch=7) is None
    assert _stored(spark, path) == {0: 5}


def test_a_run_without_its_log_entry_is_not_seen(spark, path):
    write_history(_counts(spark, {0: 1}), path)
    write_history(_counts(spark, {0: 2, 1: 2}), path)
    os.remove(f"{path}/log/000000000/000000000002.json")
    assert _stored(spark, path) == {0: 1}
    assert superseded_files(spark, path).count() == 1


def test_an_empty_history(spark, path):
    assert write_history(_counts(spark, {}), path) is None
    assert _stored(spark, path) == {}
