"""Breaking stories: words that burst in the same minute and the same posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.time import pane_end
from postpulse.operators.graph import connected_components
from postpulse.plans.inputs import TopicInputs
from postpulse.plans.insights import item_pairs, trending_bursts
from postpulse.session import small, work_root
from postpulse.sources.feed import RECORD_KEY


def breaking_stories(spark: SparkSession, tables_dir: str, min_posts: int = 3) -> DataFrame:
    """Each minute's bursting words, grouped into stories: ``minute_end, story_id, words, posts, headline``.

    Two words belong together if at least ``min_posts`` posts of the minute hold both.  ``posts`` hold at least one of the
    story's words, and the headline is the text of the one that holds the most.  All minutes are solved at once: a word of a minute is a
    node, and only bursting words are ever paired.
    """
    work_root(spark)
    t = TopicInputs(spark, tables_dir)
    bursts = trending_bursts(spark, tables_dir).select("minute_end", "word").checkpoint()
    # All minutes' numbers have the same length, so nodes of a minute sort by their word.
    node = F.format_string("%012d %s", F.unix_seconds("minute_end"), "word")
    words = t.words(keep=[*RECORD_KEY, "ts"]).withColumn("minute_end", pane_end(F.col("ts"), 60))
    held = words.join(small(bursts), ["minute_end", "word"], "left_semi").groupBy(*RECORD_KEY, "ts").agg(
        F.array_sort(F.collect_set(node)).alias("nodes")).checkpoint()

    edges = item_pairs(held.where(F.size("nodes") > 1), "nodes", "src", "dst").groupBy("src", "dst").count().where(F.col("count") >= min_posts)
    labels = connected_components(bursts.select(node.alias("node")), edges)
    stories = labels.groupBy("component").agg(F.array_sort(F.collect_list(F.substring("node", 14, 1_000_000))).alias("words"))

    per_post = held.select(*RECORD_KEY, "ts", F.explode("nodes").alias("node")).join(small(labels), "node").groupBy("component", *RECORD_KEY, "ts").count()
    first = F.min(F.struct((-F.col("count")).alias("unlike"), "ts", *RECORD_KEY)).alias("first")
    told = per_post.groupBy("component").agg(F.count("*").alias("posts"), first).select("component", "posts", "first.ts", *[f"first.{c}" for c in RECORD_KEY])
    texts = t.posts.select(*RECORD_KEY, "ts", "text").join(small(told), [*RECORD_KEY, "ts"]).groupBy("component", "posts").agg(F.min("text").alias("headline"))
    return stories.join(texts, "component").select(
        F.timestamp_seconds(F.substring("component", 1, 12).cast("long")).alias("minute_end"), F.get("words", F.lit(0)).alias("story_id"), "words", "posts", "headline")
