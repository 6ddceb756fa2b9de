"""Trends by arrival: what came in during the past minute, whatever time the posts themselves carry.

A post's time is the broker's.  Partitions may be read at different speeds, so the newest arrival says little about the others,
and a watermark that drops late rows would lose posts.  Here each batch's posts are kept by arrival, windows
are published once an arrival lies behind their end, and records that a slower partition brings later renew the windows that they lie in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.time import pane_index
from postpulse.operators.demographics import with_arrival_time
from postpulse.operators.windows import WINDOW_SLIDE_S
from postpulse.sources.feed import feed_posts
from postpulse.sources.runs import mark
from postpulse.streaming.closing import Windows, add_posts, posts_within, write_closed_trends
from postpulse.streaming.jobs import DEFAULT_TRIGGER, start

#: The mark that tells up to which window the history is complete.
_PUBLISHED = "last published slide"


def write_arrivals(records: DataFrame, stop: DataFrame, query_id: str, batch_id: int, out_root: str) -> None:
    """Add a batch of records to the history: windows that it closes, and closed ones that it adds to."""
    spark = records.sparkSession
    arrival = pane_index(F.col("broker_ts"), WINDOW_SLIDE_S)
    oldest, newest = records.agg(F.min(arrival), F.max(arrival)).first()
    posts = with_arrival_time(feed_posts(records), "broker_ts")
    add_posts(posts, f"{out_root}/posts", query_id, batch_id)

    # Windows end at the start of a slide; those up to the newest arrival's are over.
    published = mark(spark, f"{out_root}/history", _PUBLISHED)
    known = [] if published is None else [published]
    first, last = min([oldest, *known]) + 1, max([newest, *known])
    if last < first:
        return
    windows = Windows(first, last, run={"source": query_id, "batch": batch_id, "marks": {_PUBLISHED: last}})
    write_closed_trends(posts_within(spark, f"{out_root}/posts", windows), stop, windows, out_root)


def start_arrival_trends(records: DataFrame, stop: DataFrame, out_root: str, checkpoint: str, trigger: str | None = DEFAULT_TRIGGER,
                         available_now: bool = False) -> StreamingQuery:
    """Keep word, tag and bigram counts of what arrived in each minute, renewed every 5 seconds, under ``out_root``.

    ``jobs.read_stream_history`` and ``jobs.read_latest`` read them.  Every valid post counts in all windows that its
    arrival lies in, also across a restart; malformed records are skipped.
    """
    return start(records, lambda df, *batch: write_arrivals(df, stop, *batch, out_root), checkpoint, trigger, available_now, "arrival_trends")
