"""Upkeep of the history: audits repair only what lacks, and a failure at any step of a rollup or an erasure is made good."""

from __future__ import annotations

import glob
import tempfile

import pytest

from postpulse.plans import search
from tests.conftest import feed_rows, post_line, write_tables

# Posts made up for the test: an hour and a half, with one account that shares windows with others and has some alone.
LINES = [post_line(f"2024-01-01 {10 + m // 60:02d}:{m % 60:02d}:{m % 50:02d}", "bot" if m % 3 == 0 else "ann", f"news of word{m % 4}", 30, "f") for m in range(0, 90, 2)]


@pytest.fixture(scope="module")
def tables(spark):
    return write_tables(spark, {"feed_records": feed_rows([*LINES, *LINES[:9]])})


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_lookup_reads_one_file(spark, tables):
    out = tempfile.mkdtemp(prefix="postpulse-search-")
    rows = search.search_suggestion_index(spark, tables, out_root=out).collect()
    found = search.look_up(spark, f"{out}/suggestions", "News OF")
    want = sorted((r.shape, r["rank"], r.suggestion, r.total) for r in rows if r.typed == "news of")
    assert want and [tuple(r) for r in found.collect()] == want
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().executedPlan().toString()
    assert all(len(glob.glob(f"{folder}/*.parquet")) == 1 for folder in glob.glob(f"{out}/suggestions/part=*"))
