"""Readers and writers of the raw formats: count-file roots, stop files, Kafka-shaped records."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from postpulse.plans.legacy import newest_windows
from postpulse.sources.counts import count_rows, dropped_count_lines, read_count_files
from postpulse.sources.feed import feed_posts, kafka_records, publish_records
from postpulse.sources.logs import post_log_lines, read_log_files, write_post_log
from postpulse.sources.stop import default_stop_terms, read_stop_file, stop_terms

W = 1704067260000  # 2024-01-01 00:01:00 UTC in epoch milliseconds


def _write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + ("\n" if lines else ""))


def test_count_files_from_hyphenated_roots(spark):
    base = tempfile.mkdtemp(prefix="postpulse-counts-")
    root = os.path.join(base, "trend-store", "shard-07")
    # Count files made up for the test, with deliberately broken lines.
    _write(f"{root}/wordCountSplit/-{W}/part-00000", ["work 21 f 2", "big 30 m 5000000000", "bad  21 f 1", "short 21 f", "huge 21 f 99999999999999999999"])
    _write(f"{root}/tagCountSplit/-{W}/part-00000", ["#f1 22 m 1"])
    _write(f"{root}/bigramSplit/-{W}/part-00000", ["work today 3", "a b c d"])
    _write(f"{root}/bigramSplit/-{W - 86_400_000}/part-00000", [])
    _write(f"{root}/wordCount/part-00000", ["snapshot 21 f 9"])
    lines = read_count_files(spark, [root])
    rows = sorted((r.kind, r.term1, r.term2, r.age, r.gender, r["count"]) for r in count_rows(lines).collect())
    assert rows == sorted([
        ("word", "work", None, 21, "f", 2), ("word", "big", None, 30, "m", 5_000_000_000),
        ("tag", "#f1", None, 22, "m", 1), ("bigram", "work", "today", None, None, 3),
    ])
    reasons = sorted(r.reason for r in dropped_count_lines(lines).collect())
    assert reasons == ["bad_count", "field_count", "field_count", "field_count"]
    ends = {r.window_end for r in count_rows(lines).collect()}
    assert ends == {datetime(2024, 1, 1, 0, 1)}
    assert newest_windows(count_rows(lines), 200).count() == 4


def test_stop_file_and_default_list(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="postpulse-stop-"), "stop.txt")
    _write(path, ["The", "the", "don't", "", "a "])
    assert sorted(r.term for r in stop_terms(read_stop_file(spark, path)).collect()) == ["", "a ", "don't", "the"]
    defaults = {r.term for r in default_stop_terms(spark).collect()}
    assert {"the", "dont", "i"} <= defaults and not any("'" in t for t in defaults)


def test_kafka_shaped_records_round_trip(spark):
    ts = datetime(2024, 1, 1, tzinfo=timezone.utc)
    lines = ["2024-01-01 00:00:01\tann\thi\t21\tf", "2024-01-01 00:00:01\tann\thi\t21\t"]
    kafka = spark.createDataFrame(
        [(None, line.encode(), "posts.live", 0, i, ts, 0) for i, line in enumerate(lines)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    )
    posts = feed_posts(kafka_records(kafka)).collect()
    assert [(p.msg_offset, p.user_name, p.age) for p in posts] == [(0, "ann", 21)]
    out = publish_records(spark.createDataFrame([(line,) for line in lines], "line STRING"), "posts.live").collect()
    assert [(r.topic, r.key, bytes(r.value).decode()) for r in out] == [("posts.live", None, line) for line in lines]


def test_post_log_round_trip(spark):
    posts = spark.createDataFrame(
        [(datetime(2024, 1, 1, 0, 0, 1, tzinfo=timezone.utc), "ann", "two\tlines\nhere", 21, "f"),
         (datetime(2024, 1, 1, 0, 0, 2, tzinfo=timezone.utc), "bob", None, 30, "m")],
        "ts TIMESTAMP, user_name STRING, text STRING, age INT, gender STRING",
    )
    folder = os.path.join(tempfile.mkdtemp(prefix="postpulse-log-"), "log")
    write_post_log(post_log_lines(posts), folder)
    back = sorted(r.line for r in read_log_files(spark, folder).collect())
    assert back == ["2024-01-01 00:00:01\tann\ttwo lines here\t21\tf", "2024-01-01 00:00:02\tbob\t\t30\tm"]
    assert all(r.file_path.startswith("file:") or r.file_path.startswith("/") for r in read_log_files(spark, folder).collect())
    assert read_log_files(spark, folder).where(F.col("line").contains("\n")).count() == 0


def test_window_sorts(spark):
    from postpulse.operators.windows import sort_bigrams, sort_by_frequency

    e1, e2 = datetime(2024, 1, 1, 0, 1), datetime(2024, 1, 1, 0, 2)
    words = spark.createDataFrame([(e2, "b", 1), (e1, "a", 1), (e1, "c", 3), (e1, "b", 1)], "window_end TIMESTAMP, word STRING, count BIGINT")
    assert [(r.window_end, r.word) for r in sort_by_frequency(words, ["word"]).collect()] == [(e1, "c"), (e1, "a"), (e1, "b"), (e2, "b")]
    pairs = spark.createDataFrame([(e1, "b", "a", 9), (e1, "a", "z", 1), (e1, "a", "b", 5)], "window_end TIMESTAMP, word1 STRING, word2 STRING, count BIGINT")
    assert [(r.word1, r.word2) for r in sort_bigrams(pairs).collect()] == [("a", "b"), ("a", "z"), ("b", "a")]
