"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark with a partial ``WindowGroupLimit``
before the shuffle, so each task sends at most k rows per group and a group holding most of the
data never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    k: int,
    rank_col: str | None = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (ties must be broken inside ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    ranked = df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    if rank_col:
        return ranked.withColumnRenamed("_rank", rank_col)
    return ranked.drop("_rank")


def global_top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, ranked 1..k.

    ``orderBy().limit()`` becomes a ``TakeOrderedAndProject``: each task keeps its own best k
    and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))
