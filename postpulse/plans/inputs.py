"""Shared, lazily built inputs of the jobs over one folder of tables.

Nothing here is cached: every property is a lazy DataFrame, and Spark plans each job whole, so
filters placed by a job (a time span, a term list) still reach the parse and tokenize steps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import is_tag, is_word
from postpulse.operators.tokens import post_bigrams, post_terms, with_tokens
from postpulse.sources.feed import RECORD_KEY, feed_posts
from postpulse.sources.stop import stop_terms
from postpulse.sources.tables import read_table

TERM_COLUMNS = [*RECORD_KEY, "ts", "age", "gender"]
# Records whose terms one task sums over windows; their sums take about 200 MB.
RECORDS_PER_TASK = 50_000


class TopicInputs:
    """Records, posts, stop terms and terms of the post topic stored under ``tables_dir``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @cached_property
    def records(self) -> DataFrame:
        return self.table("feed_records")

    @cached_property
    def stop(self) -> DataFrame:
        return stop_terms(self.table("stop_entries"))

    def watch_terms(self, board: str) -> DataFrame:
        """Distinct terms of one board, exactly as stored."""
        return self.table("watch_terms").where(F.col("board") == board).select("term").distinct()

    @cached_property
    def posts(self) -> DataFrame:
        return feed_posts(self.records)

    @cached_property
    def sum_tasks(self) -> int:
        """How many tasks sum the terms of all records over windows, 0 if Spark's own choice does."""
        tasks = -(-self.records.count() // RECORDS_PER_TASK)
        return tasks if tasks > self.spark.sparkContext.defaultParallelism else 0

    def tokenized(self, posts: DataFrame | None = None) -> DataFrame:
        return with_tokens(self.posts if posts is None else posts)

    def terms(self, posts: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
        """Non-stop token occurrences (``explode_post_terms`` rows) of the given or all posts."""
        return post_terms(self.tokenized(posts), self.stop, keep or TERM_COLUMNS)

    def words(self, posts: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
        return self.terms(posts, keep).where(is_word(F.col("term"))).withColumnRenamed("term", "word")

    def tags(self, posts: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
        return self.terms(posts, keep).where(is_tag(F.col("term"))).withColumnRenamed("term", "tag")

    def bigrams(self, posts: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
        return post_bigrams(self.tokenized(posts), keep or [*RECORD_KEY, "ts"])
