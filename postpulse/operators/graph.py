"""Connected components of an undirected graph given as an edge table.

Labels start as the node itself and repeatedly take the smallest label among neighbours, as
joins over the edge table; the loop ends when no label changes.  Each round's labels are cut
from their lineage with ``checkpoint()`` (reliable, in the session's checkpoint folder), so a long
chain of rounds neither grows the plan nor depends on recomputation after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import work_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` where component is the smallest node of its component.

    ``nodes`` has column ``node``; ``edges`` has ``src, dst`` (either direction is enough).
    """
    spark = nodes.sparkSession
    work_root(spark)
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("component")).distinct().checkpoint()
    changed = 1
    while changed:
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.min("component").alias("offer")
        )
        updated = labels.join(offered, "node", "left").select(
            "node", F.least("component", F.coalesce("offer", "component")).alias("component"),
            (F.col("offer") < F.col("component")).alias("changed"),
        )
        updated = updated.checkpoint()
        changed = updated.where(F.col("changed")).limit(1).count()
        labels = updated.select("node", "component")
    return labels
