"""Near-duplicate documents by SimHash fingerprints, searched with BK-trees.

Two 64-bit fingerprints that differ in at most three bits agree on at least two of five bit groups.  Every pair of
groups therefore deals the distinct fingerprints into shards, and linked fingerprints meet in one shard at least.
A shard's BK-tree keys each child by its Hamming distance to the parent, and a search follows only the edges
within the radius of the distance to the node at hand.  Trees are built where their shard lies: all fingerprints
together grow with the corpus, so they are never broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.components import components
from postpulse.session import work_root

#: Shingles hashed at once, fingerprints searched at once, and pairs of a search held at once.
_SHINGLES, _SHARD_ROWS, _PAIRS = 1 << 16, 1 << 18, 1 << 20


def fingerprint(text: str, shingle: int = 3) -> int:
    """Each bit is that of most shingle hashes; ``shingle`` words make one, and fewer words make one together."""
    words = text.encode().lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    line = b" ".join(words)
    firsts = np.r_[0, ends[:-1] + 1][: max(1, len(words) - shingle + 1)].tolist()
    lasts = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for low in range(0, len(firsts), _SHINGLES):
        parts = [line[a:b] for a, b in zip(firsts[low : low + _SHINGLES], lasts[low : low + _SHINGLES])]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), ">u8", len(parts))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(firsts)).tobytes(), "big", signed=True)


def fingerprints(text: str = "text", shingle: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit integer; a null text has the one of an empty text, zero."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: fingerprint(t or "", shingle)).astype("int64")

    return of(F.col(text))


def _masks(radius: int) -> list[int]:
    """Bit masks of which one at least covers no bit that differs, for any ``radius`` differing bits."""
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    groups = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(groups, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


class Forest:
    """One BK-tree for each shard of fingerprints; ``shards`` must be in order.  All trees grow level by level."""

    def __init__(self, shards: np.ndarray, values: np.ndarray) -> None:
        self.values = values
        new = np.r_[True, shards[1:] != shards[:-1]]
        self.root = np.flatnonzero(new)[np.cumsum(new) - 1]
        rest = np.flatnonzero(~new)
        parent = self.root[rest]
        children, keys = [], []
        while len(rest):
            # A child is the first of those that lie at one distance from one parent; the others go below it.
            key = parent * 65 + np.bitwise_count(values[rest] ^ values[parent])
            order = np.argsort(key, kind="stable")
            rest, key = rest[order], key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            child = rest[new]
            children.append(child)
            keys.append(key[new])
            parent, rest = child[np.cumsum(new) - 1][~new], rest[~new]
        self.keys = np.concatenate(keys) if keys else np.empty(0, np.int64)
        order = np.argsort(self.keys)
        self.keys = self.keys[order]
        self.children = np.concatenate(children)[order] if children else self.keys

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of one shard within the radius, each once or twice, in batches of bounded size."""
        waiting = [(np.arange(len(self.values)), self.root)]
        while waiting:
            queries, nodes = waiting.pop()
            if len(queries) > _PAIRS:
                half = len(queries) // 2
                waiting += [(queries[:half], nodes[:half]), (queries[half:], nodes[half:])]
                continue
            distance = np.bitwise_count(self.values[queries] ^ self.values[nodes]).astype(np.int64)
            near = (distance <= radius) & (queries != nodes)
            if near.any():
                yield queries[near], nodes[near]
            low = np.searchsorted(self.keys, nodes * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.keys, nodes * 65 + np.minimum(distance + radius, 64), "right")
            width = high - low
            if total := int(width.sum()):
                steps = np.arange(total) - np.repeat(np.cumsum(width) - width, width)
                waiting.append((np.repeat(queries, width), self.children[np.repeat(low, width) + steps]))


def join_sets(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a`` and ``b`` pairwise; a set's label is its smallest member."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        if (low == high).all():
            return labels
        np.minimum.at(labels, high, low)
        while (labels != (up := labels[labels])).any():
            labels = up


def _shard_links(radius: int):
    """A task that turns sorted rows ``shard, value`` into ``a, b``: each value and the first one it is connected to."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, values = np.empty(0, np.int64), np.empty(0, np.int64)

        def found(n: int) -> pa.RecordBatch:
            labels, forest = np.arange(n), Forest(shards[:n], values[:n].view(np.uint64))
            for a, b in forest.links(radius):
                labels = join_sets(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(n))
            return pa.RecordBatch.from_arrays([pa.array(values[linked]), pa.array(values[labels[linked]])], ["a", "b"])

        for batch in batches:
            shards = np.r_[shards, batch.column(0).to_numpy()]
            values = np.r_[values, batch.column(1).to_numpy()]
            if len(shards) > _SHARD_ROWS and (n := int(np.searchsorted(shards, shards[-1]))):
                yield found(n)
                shards, values = shards[n:], values[n:]
        if len(shards):
            yield found(len(shards))

    return search


def _grouped(docs: DataFrame, shingle: int, radius: int) -> DataFrame:
    """``doc_id, text_key, fingerprint, first`` for every row; ``first`` is the smallest id of its component, with a text's key."""
    spark = docs.sparkSession
    work_root(spark)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_key"), fingerprints(shingle=shingle).alias("fingerprint")).checkpoint()
    named = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_key"))
    distinct = marked.groupBy("fingerprint").agg(F.min(named).alias("first"))
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(radius))])
    dealt = distinct.select(F.explode(shards).alias("shard"), "fingerprint").repartition("shard").sortWithinPartitions("shard")
    roots = components(dealt.mapInArrow(_shard_links(radius), "a long, b long"))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("first"))
    return marked.join(grouped.drop("first").join(firsts, "root").select("fingerprint", "first"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row.

    Fingerprints link at ``radius`` or fewer differing bits, and a component is all that links reach.  Its
    id is its smallest document id.  Equal texts always share a component, and so do all texts without a word,
    null included.  A row without an id belongs to its component but never names it.
    """
    return _grouped(docs, shingle, radius).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_first(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` without those that have a near duplicate with a smaller id.

    Texts under one id are told apart: each stays unless it is a near duplicate of another that stays.  Of rows with the same
    id and text one stays.  Rows without an id stay.
    """
    key = ["doc_id", "_text_key"]
    extra = _grouped(docs, shingle, radius).where(F.struct("doc_id", "text_key") != F.col("first")).where("doc_id IS NOT NULL")
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    kept = keyed.join(extra.select("doc_id", F.col("text_key").alias("_text_key")).distinct(), key, "left_anti").select(*keyed.columns)
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return kept.withColumn("_unnamed", unnamed).dropDuplicates([*key, "_unnamed"]).drop("_text_key", "_unnamed")
