"""Moments that must not shift: the repeated autumn hour, and time that only posts without tokens carry."""

import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F

from postpulse.operators.tokens import explode_tokens
from postpulse.plans.legacy import newest_window_end, newest_windows


def test_newest_windows_in_the_repeated_hour(spark):
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        newest = int(datetime(2026, 11, 1, 6, 30, tzinfo=timezone.utc).timestamp())
        rows = spark.range(3).select(F.timestamp_seconds(F.lit(newest) - F.col("id") * 5).alias("window_end"))
        assert newest_window_end(rows) == newest * 1_000_000
        kept = newest_windows(rows, 2).select(F.unix_seconds("window_end")).collect()
        assert sorted(r[0] for r in kept) == [newest - 5, newest]
    finally:
        os.environ.pop("TZ") if before is None else os.environ.__setitem__("TZ", before)
        time.tzset()


def test_posts_without_tokens_stay_above_the_watermark(spark):
    posts = spark.createDataFrame([(1, ["a"]), (2, [])], "ts long, tokens array<string>")
    exploded = explode_tokens(posts, ["ts"])
    assert [(r.ts, r.pos, r.term) for r in exploded.collect()] == [(1, 1, "a")]
    assert "size(tokens" not in exploded._jdf.queryExecution().optimizedPlan().toString()
