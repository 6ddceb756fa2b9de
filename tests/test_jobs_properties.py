"""Jobs without a plain SQL statement, checked against brute force or their stated tolerances,
plus the rewrite and idempotency properties the jobs rely on."""

from __future__ import annotations

import glob
import math
import os
import random
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions.time import epoch_seconds
from postpulse.operators.graph import connected_components
from postpulse.operators.ordering import prior_max
from postpulse.operators.windows import latest_window_sums, select_latest_windows, window_counts
from postpulse.plans import files, insights, topic
from postpulse.plans.inputs import TopicInputs
from postpulse.sources.history import history_files
from tests.conftest import feed_rows, post_line, write_tables


def test_approx_top_words_within_tolerance(spark, small_dir):
    approx = insights.approx_top_words_per_window(spark, small_dir).collect()
    exact_rows = topic.window_word_counts(spark, small_dir).groupBy("window_end", "word").agg(F.sum("count").alias("c")).collect()
    exact = defaultdict(dict)
    for r in exact_rows:
        exact[r.window_end][r.word] = r.c
    reported = defaultdict(list)
    for r in approx:
        reported[r.window_end].append(r)
    assert set(reported) == set(exact)
    for end, counts in exact.items():
        total = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c10 = ranked[9] if len(ranked) >= 10 else 0
        rows = sorted(reported[end], key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, len(counts))
        names = {r.word for r in rows}
        for r in rows:
            assert counts[r.word] <= r.estimate <= counts[r.word] + 0.01 * total
            assert counts[r.word] >= c10 - 0.01 * total
        for w, c in counts.items():
            if c > c10 + 0.01 * total:
                assert w in names
        assert [(-r.estimate, r.word) for r in rows] == sorted((-r.estimate, r.word) for r in rows)


def test_approx_distinct_posters_within_tolerance(spark, small_dir):
    approx = {(r.minute_end, r.tag): r.users for r in insights.approx_distinct_posters_per_tag(spark, small_dir).collect()}
    tags = TopicInputs(spark, small_dir).tags(keep=["ts", "user_name"])
    from postpulse.functions.time import pane_end

    exact = {
        (r.minute_end, r.tag): r.users
        for r in tags.groupBy(pane_end(F.col("ts"), 60).alias("minute_end"), "tag")
        .agg(F.countDistinct("user_name").alias("users")).collect()
    }
    assert set(approx) == set(exact)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.99 * len(exact)
    assert min(approx.values()) >= 1


def test_arrival_lag_quantiles_within_rank_bounds(spark, small_dir):
    got = {r.msg_partition: r for r in topic.arrival_lag_quantiles(spark, small_dir).collect()}
    posts = TopicInputs(spark, small_dir).posts
    lags = defaultdict(list)
    for r in posts.select("msg_partition", ((F.unix_micros("broker_ts") - F.unix_micros("ts")) / 1e6).alias("lag")).collect():
        lags[r.msg_partition].append(r.lag)
    assert set(got) == set(lags)
    for part, values in lags.items():
        values.sort()
        n = len(values)
        assert got[part].posts == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= got[part][name] <= values[hi - 1]


def test_phrase_chain_matches_brute_force(spark, small_dir):
    t = TopicInputs(spark, small_dir)
    pairs = defaultdict(Counter)
    for r in t.bigrams(keep=[]).groupBy("word1", "word2").count().collect():
        pairs[r.word1][r.word2] = r["count"]
    seeds = [r.term for r in t.watch_terms("live_plot").collect()]
    want = set()
    for seed in seeds:
        chain = [seed]
        want.add((seed, 0, seed))
        for step in range(1, 6):
            options = [(-c, w) for w, c in pairs[chain[-1]].items() if w not in chain]
            if not options:
                break
            chain.append(min(options)[1])
            want.add((seed, step, chain[-1]))
    got = {(r.seed, r.step, r.word) for r in insights.phrase_completion_chain(spark, small_dir).collect()}
    assert got == want


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node STRING"),
        spark.createDataFrame(edges, "src STRING, dst STRING"),
    ).collect()
    assert {r.node: r.component for r in got} == want


def test_prior_max_matches_brute_force(spark):
    rng = random.Random(3)
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(300):
        order = base + timedelta(microseconds=rng.choice([0, 1, 999_999, 1_000_000]) + rng.randrange(0, 180) * 1_000_000)
        rows.append((i, order, rng.randrange(0, 1000)))
    df = spark.createDataFrame(rows, "id INT, o TIMESTAMP, v INT")
    got = {r.id: r.before for r in prior_max(df, "o", "v", "before").collect()}
    for i, o, _ in rows:
        earlier = [v for _, o2, v in rows if o2 < o]
        assert got[i] == (max(earlier) if earlier else None)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    seconds=st.lists(st.integers(min_value=0, max_value=400), min_size=1, max_size=40),
    as_of=st.integers(min_value=0, max_value=100).map(lambda k: k * 5),
    n=st.integers(min_value=1, max_value=30),
)
def test_weighted_sums_equal_window_sums(spark, seconds, as_of, n):
    base = 1_704_067_200
    rows = [(datetime.fromtimestamp(base + s, tz=timezone.utc), f"w{s % 3}") for s in seconds]
    df = spark.createDataFrame(rows, "ts TIMESTAMP, term STRING")
    as_of_s = base + as_of
    weighted = {r.term: r.frequency for r in latest_window_sums(df, ["term"], as_of_s, n).collect()}
    plain = {
        r.term: r.total
        for r in select_latest_windows(window_counts(df, ["term"]), as_of_s, n).groupBy("term").agg(F.sum("count").alias("total")).collect()
    }
    assert weighted == plain


@pytest.mark.parametrize(("size_s", "slide_s"), [(60, 5), (30, 30), (105, 7)])
def test_window_counts_shuffle_once_and_equal_sparks_windows(spark, size_s, slide_s):
    rows = [(datetime.fromtimestamp(s, tz=timezone.utc), term) for s, term in
            [(-3, "a"), (0, "a"), (4, "a"), (5, "b"), (59, None), (60, "a"), (61, None), (3599, "b"), (3600, "b"), (3600, "b")]]
    df = spark.createDataFrame(rows, "ts timestamp, term string")
    counts = window_counts(df, ["term"], size_s=size_s, slide_s=slide_s)
    assert counts._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    window = F.window("ts", f"{size_s} seconds", f"{slide_s} seconds")
    expected = df.groupBy(window.alias("w"), "term").count().select("w.end", "term", "count")
    assert sorted(map(str, counts.collect())) == sorted(str(r).replace("end=", "window_end=") for r in expected.collect())


def test_term_counts_move_their_rows_once(spark, small_dir):
    plan = topic.window_term_counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # The stop list has a shuffle of its own, without ages.
    assert len([step for step in plan.splitlines() if "Exchange hashpartitioning" in step and "age#" in step]) == 1


def test_word_counts_list_windows_after_the_sums(spark, small_dir):
    plan = topic.window_word_counts(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # The plan's last steps come first.
    assert plan.index("Generate posexplode") < plan.index("Aggregate")


def test_window_counts_sum_to_twelve_per_occurrence(spark, small_dir):
    terms = TopicInputs(spark, small_dir).terms(keep=["ts", "age", "gender"])
    total = window_counts(terms, ["term", "age", "gender"]).agg(F.sum("count")).first()[0]
    assert total == 12 * terms.count()


def test_archive_to_post_log(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    out = tempfile.mkdtemp(prefix="postpulse-log-")
    first = files.archive_to_post_log(spark, tables, out_dir=os.path.join(out, "a"))
    rows = first.collect()
    again = sorted(tuple(r) for r in files.archive_to_post_log(spark, tables, out_dir=os.path.join(out, "b")).collect())
    assert sorted(tuple(r) for r in rows) == again
    start = datetime(2026, 5, 4, 17, tzinfo=timezone.utc).replace(tzinfo=None)
    genders, ages = Counter(), Counter()
    for r in rows:
        assert start <= r.ts < start + timedelta(hours=1) and r.ts.microsecond == 0
        assert 15 <= r.age <= 60 and r.gender in ("f", "m", "o")
        fields = [r.ts.strftime("%Y-%m-%d %H:%M:%S"), r.user_name, r.text, str(r.age), r.gender]
        assert r.line == "\t".join(fields) and "\n" not in r.line and r.line.count("\t") == 4
        genders[r.gender] += 1
        ages[r.age] += 1
    n = len(rows)
    assert n >= 10_000
    assert all(abs(c / n - 1 / 3) <= 0.02 for c in genders.values())
    assert all(abs(c / n - 1 / 46) <= 0.25 / 46 for c in ages.values()) and len(ages) == 46
    written = spark.read.text(os.path.join(out, "a")).count()
    assert written == n


def _files_per_hour(spark, path):
    return [r["count"] for r in history_files(spark, path).groupBy("kind", "window_hour").count().collect()]


@pytest.mark.parametrize("as_of", ["2026-05-04 20:00:00", "2026-05-04 18:30:00"])
def test_dashboard_windows_ignore_posts_outside_span(spark, small_dir, as_of):
    from postpulse.plans import dashboard

    full = sorted(tuple(r) for r in dashboard.top_words_by_gender(spark, small_dir, as_of=as_of).collect())
    t = TopicInputs(spark, small_dir)
    as_of_s = epoch_seconds(as_of)
    words = t.words(t.posts.where(F.col("gender").isin("f", "m", "o")), keep=["ts", "gender"])
    counts = select_latest_windows(window_counts(words, ["gender", "word"]), as_of_s, 12)
    sums = counts.groupBy("gender", "word").agg(F.sum("count").alias("f")).collect()
    best = defaultdict(list)
    for r in sums:
        best[r.gender].append((-r.f, r.word))
    label = {"f": "female", "m": "male", "o": "other"}
    want = sorted((label[g], w, -nf) for g, items in best.items() for nf, w in sorted(items)[:10])
    assert full == want


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from postpulse.plans import dashboard

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(tuple(r) for r in topic.window_bigram_counts(spark, small_dir).collect()),
                sorted(tuple(r) for r in dashboard.top_words_by_gender(spark, small_dir).collect()),
                sorted(tuple(r) for r in insights.next_word_table(spark, small_dir).collect()),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_counts_of_rare_keys_are_shuffled_before_they_are_summed(spark, small_dir):
    for counts in (topic.window_term_counts, topic.window_word_counts):
        plan = counts(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        above, below = plan.split("Exchange hashpartitioning(span", 1)
        assert "partial_sum" in above
        assert "partial_sum" not in below


def test_more_tasks_sum_the_terms_of_more_records(spark, monkeypatch):
    lines = [post_line(f"2024-01-01 00:00:{i:02d}", "u", f"rain falls{i}", 30, "f") for i in range(30)]
    tables = write_tables(spark, {"feed_records": feed_rows(lines)})
    expected = sorted(map(tuple, topic.window_word_counts(spark, tables).collect()))
    monkeypatch.setattr("postpulse.plans.inputs.RECORDS_PER_TASK", 3)
    counts = topic.window_word_counts(spark, tables)
    assert counts.rdd.getNumPartitions() == 10
    assert sorted(map(tuple, counts.collect())) == expected
