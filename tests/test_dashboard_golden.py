"""A five-post scenario with hand-worked answers for every dashboard report.

Windows are 60 s long every 5 s; with as_of 00:01:05 and N = 2, window W1 ends at 00:01:00 and
holds posts 1-4, W2 ends at 00:01:05 and holds posts 3-5, so posts 3 and 4 count twice.
"""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover

from postpulse.plans import dashboard, insights
from tests.conftest import feed_rows, post_line, utc, write_tables

# Posts made up for the test.
POSTS = [
    ("2024-01-01 00:00:01", "ann", "Work today, work! #F1", 21, "f"),
    ("2024-01-01 00:00:03", "bob", "I don't work today #f1", 22, "m"),
    ("2024-01-01 00:00:05", "cy", "sad night #movie", 60, "o"),
    ("2024-01-01 00:00:59", "dee", "work today", 19, "f"),
    ("2024-01-01 00:01:00", "eli", "the night #f1", 45, "m"),
]
AS_OF = "2024-01-01 00:01:05"
W1, W2 = utc("2024-01-01 00:01:00"), utc("2024-01-01 00:01:05")


@pytest.fixture(scope="module")
def tables(spark):
    stop = sorted({w.replace("'", "") for w in StopWordsRemover.loadDefaultStopWords("english")})
    watch = [(1, "plot", "work", utc("2024-01-01 00:00:00")), (2, "plot", "rain", utc("2024-01-01 00:00:00"))]
    return write_tables(spark, {
        "feed_records": feed_rows([post_line(*p) for p in POSTS]),
        "stop_entries": [(w,) for w in stop],
        "watch_terms": watch,
    })


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def naive(dt):
    return dt.replace(tzinfo=None)


def test_top_words_by_gender(spark, tables):
    got = rows(dashboard.top_words_by_gender(spark, tables, as_of=AS_OF, n_windows=2, n=2), "gender", "word", "frequency")
    assert got == sorted([("female", "work", 4), ("female", "today", 3), ("male", "night", 1), ("male", "today", 1),
                          ("other", "night", 2), ("other", "sad", 2)])


def test_word_trend(spark, tables):
    got = rows(dashboard.word_trend(spark, tables, words=("work", "night"), as_of=AS_OF, n_windows=2), "window_end", "word", "frequency")
    assert got == sorted([(naive(W1), "work", 4), (naive(W1), "night", 1), (naive(W2), "work", 1), (naive(W2), "night", 2)])


def test_word_age_distribution(spark, tables):
    got = rows(dashboard.word_age_distribution(spark, tables, word="work", as_of=AS_OF, n_windows=2), "age_band", "frequency")
    assert got == [("10s", 2), ("20s", 3)]


def test_tag_trend(spark, tables):
    got = rows(dashboard.tag_trend(spark, tables, tags=("#f1", "#movie"), as_of=AS_OF, n_windows=2), "window_end", "tag", "frequency")
    assert got == sorted([(naive(W1), "#f1", 2), (naive(W1), "#movie", 1), (naive(W2), "#f1", 1), (naive(W2), "#movie", 1)])


def test_top_tags_by_gender(spark, tables):
    got = rows(dashboard.top_tags_by_gender(spark, tables, as_of=AS_OF, n_windows=2), "gender", "tag", "frequency")
    assert got == [("female", "#f1", 1), ("male", "#f1", 2), ("other", "#movie", 2)]


def test_next_words(spark, tables):
    got = rows(dashboard.next_words(spark, tables, word="work", as_of=AS_OF, n_windows=2), "rank", "word2", "frequency")
    assert got == [(1, "today", 4), (2, "#f1", 1)]
    the = rows(dashboard.next_words(spark, tables, word="the", as_of=AS_OF, n_windows=2), "rank", "word2", "frequency")
    assert the == [(1, "night", 1)]


def test_watch_series_is_zero_filled(spark, tables):
    got = rows(insights.watch_series_backfill(spark, tables, board="plot", start="2024-01-01 00:01:00", end=AS_OF),
               "window_end", "term", "count")
    assert got == sorted([(naive(W1), "work", 4), (naive(W1), "rain", 0), (naive(W2), "work", 1), (naive(W2), "rain", 0)])


def test_latest_window_top_words(spark, tables):
    got = rows(dashboard.latest_window_top_words(spark, tables, as_of="2024-01-01 00:01:00", n=3), "rank", "word", "count")
    assert got == [(1, "work", 4), (2, "today", 3), (3, "night", 1)]


def test_word_age_distribution_literal_rows(spark, tables):
    got = rows(dashboard.word_age_distribution(spark, tables, word="work", as_of=AS_OF, n_windows=2, merge_bands=False),
               "age_band", "frequency")
    assert got == [("10s", 2), ("20s", 1), ("20s", 2)]


def test_arrival_time_and_labels(spark):
    from postpulse.operators.demographics import with_arrival_time, with_age_band
    from postpulse.operators.windows import with_window_label

    df = spark.createDataFrame([(W1, 19)], "window_end TIMESTAMP, age INT")
    row = with_age_band(with_window_label(with_arrival_time(df, "window_end", "arrived"))).first()
    assert (row.window_label, row.age_band, row.arrived) == ("00:01:00", "10s", row.window_end)
    now = with_arrival_time(df).first().ts
    assert now is not None
