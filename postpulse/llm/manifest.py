"""A Merkle manifest of a dataset: one digest for all rows, and for each row a proof that it is among them.

Rows are leaves of a binary tree for each group, and the groups' tops are the leaves of one more tree.  A leaf's rank gives its
place, and the binary digits of the rank are its way up.  Blocks of neighbouring ranks are rolled up digit by digit: grouping by
all higher digits nests two nodes in their parent, until one row holds the whole block.  The tops of
the blocks form a tree again, a block's size smaller, and so on.  Each block is then unfolded to its leaves with the digests
that lay beside their way.  No task holds more than one block at a time, however large a group is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.session import BROADCAST_ROW_LIMIT, work_root

#: Digits of a rank within a block.
LEVELS = 8

PATH = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """The SHA-256 of all parts together, as lowercase hexadecimal text."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows read the same; a null is a dash."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf(*values: Column) -> Column:
    return digest(*map(field, values))


def fold(start: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along its path."""
    return F.aggregate(path, start, lambda node, beside: digest(beside["before"], node, beside["after"]))


def proof_digest(path: Column) -> Column:
    """One digest of all that lies beside the path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def _small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROW_LIMIT else rows


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, counted from 0 in each ``tree`` by ``order``, and ``total``, the tree's number of nodes.

    Rows are dealt out in order, so a rank is the count of earlier parts and the place in the row's own part.
    """
    # Written once, as another run could draw the parts' bounds elsewhere.
    parts = nodes.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()).checkpoint()
    sizes = parts.groupBy("tree", "part").agg(F.count("*").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part")
    starts = sizes.select("tree", "part", (F.sum("size").over(earlier) - F.col("size")).alias("first"), F.sum("size").over(Window.partitionBy("tree")).alias("total"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    return parts.withColumn("place", place).join(_small(starts.checkpoint()), ["tree", "part"]).withColumn(
        "rank", F.col("first") + F.col("place")).drop("part", "place", "first")


def _roll_up(nodes: DataFrame) -> DataFrame:
    """``tree, total, block, digest, below``: each block of ranks as one nested row."""
    digits = [f"digit{i}" for i in range(LEVELS)]
    rows = nodes.select(
        "tree", "total", F.shiftright("rank", LEVELS).alias("block"), "digest", F.col("held").alias("below"),
        *[F.shiftright("rank", i).bitwiseAND(1).cast("tinyint").alias(d) for i, d in enumerate(digits)],
    ).repartition("tree", "total", "block")
    for level, digit in enumerate(digits):
        children = F.sort_array(F.collect_list(F.struct(digit, "digest", "below")))
        rows = rows.groupBy("tree", "total", "block", *digits[level + 1:]).agg(children.alias("below"))
        # A tree that has come down to one node is done; further levels only wrap it.
        joined = F.sha2(F.array_join(F.col("below")["digest"], ""), 256)
        rows = rows.withColumn("digest", F.when(F.col("total") > 1 << level, joined).otherwise(F.col("below")[0]["digest"]))
    return rows


def _children(node: Column, level: int, total: Column) -> Column:
    """The nodes one level below ``node``, each with its path, which starts with the digest beside it."""
    def child(c: Column, i: Column) -> Column:
        before = F.when(i == 1, node["below"][0]["digest"]).otherwise("")
        after = F.when(i == 0, F.coalesce(F.get(node["below"], F.lit(1))["digest"], F.lit(""))).otherwise("")
        step = F.array(F.struct(before.alias("before"), after.alias("after")))
        path = F.when(total > 1 << level, F.concat(step, node["path"])).otherwise(node["path"])
        return F.struct(c["below"].alias("below"), path.alias("path"))

    return F.transform(node["below"], child)


def _one_level(level: int, total: Column) -> Callable[[Column], Column]:
    return lambda node: _children(node, level, total)


def _unfold(below: Column, above: Column, total: Column) -> Column:
    """The leaves under a block's nested row, each as ``below`` and its path up to the root."""
    nodes = F.array(F.struct(below.alias("below"), above.alias("path")))
    for level in reversed(range(LEVELS)):
        nodes = F.flatten(F.transform(nodes, _one_level(level, total)))
    return nodes


def climb(nodes: DataFrame, most: int) -> DataFrame:
    """``tree, held, path, top`` from ``tree, rank, total, digest, held``; ``most`` is the size of the largest tree."""
    blocks = _roll_up(nodes)
    if most <= 1 << LEVELS:
        blocks = blocks.select("*", F.array().cast(PATH).alias("above"), F.col("digest").alias("top"))
    else:
        blocks = blocks.checkpoint()
        size = F.shiftright(F.col("total") - 1, LEVELS) + 1
        tops = blocks.select("tree", F.col("block").alias("rank"), size.alias("total"), "digest", F.col("block").alias("held"))
        upper = climb(tops, ((most - 1) >> LEVELS) + 1).select("tree", F.col("held").alias("block"), F.col("path").alias("above"), "top")
        blocks = blocks.join(upper, ["tree", "block"])
    leaves = F.explode(_unfold(F.col("below"), F.col("above"), F.col("total")))
    return blocks.select("tree", "top", leaves.alias("leaf")).select("tree", F.col("leaf.below").alias("held"), F.col("leaf.path").alias("path"), "top")


def _largest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("total")).first()[0] or 0


def prove(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """All columns of ``leaves`` with ``subroot``, ``root`` and ``path``, the digests beside the leaf's way to the root.

    ``leaves`` has a column ``leaf``.  Each value of ``group``, null included, is a tree of its own, its leaves by
    ``order`` and then by digest, nulls first; the trees' tops are ordered by that value.  A level with an odd number of nodes hashes the last
    one alone.  Repeated rows are leaves of their own.  An empty table gives no rows.
    """
    work_root(leaves.sparkSession)
    # Groups as text that is never null and sorts nulls first.
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    columns = leaves.columns
    nodes = leaves.select(tree.alias("tree"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("held"), F.col("leaf").alias("digest"), *[
        F.col(f"`{c}`").alias(f"by{i}") for i, c in enumerate(order)])
    placed = ranked(nodes, [*[f"by{i}" for i in range(len(order))], "digest"]).select("tree", "rank", "total", "digest", "held").checkpoint()
    within = climb(placed, _largest(placed)).checkpoint()

    tops = within.groupBy("tree").agg(F.first("top").alias("digest"))
    forest = tops.select(F.lit("").alias("tree"), F.col("tree").alias("held"), "digest")
    forest = ranked(forest, ["held"]).checkpoint()
    above = climb(forest, _largest(forest)).select(F.col("held").alias("tree"), F.col("path").alias("rest"), F.col("top").alias("root")).checkpoint()
    return within.join(_small(above), "tree").select("held.*", F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))
