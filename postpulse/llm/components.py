"""Connected components of a graph too large for one machine, by alternating stars.

Each round links every node to the smallest node next to it (Kiveris et al., 2014), first for the larger
neighbours and then for the smaller ones.  The edges become stars around the smallest node of each component
after a number of rounds that grows with the logarithm of its size.  Edges stay distributed; only a count and a
checksum reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import work_root


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``a, b`` that is not the smallest of its component.

    Loops and repeated edges are ignored; without edges the result is empty.
    """
    work_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().checkpoint()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(nearest.select("a", F.col("least").alias("b"))).distinct().checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
