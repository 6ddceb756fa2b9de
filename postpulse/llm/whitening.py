"""Whiten embeddings: centre them, turn them onto their principal components and scale each to variance one.

Entries are read as fixed-point numbers, so sums over any number of vectors are exact.  Tasks reduce their vectors to a
count, sums and centred products, which are merged before they reach the driver; there the covariance, a matrix of the
vector's size, is solved (``eigen.py``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.eigen import largest_eigenpairs

#: Fixed-point steps in one unit, and the offset that keeps the numbers positive.
STEPS, OFFSET = 64, 1_000_000
#: Partial moments that reach the driver.
_MERGED = 16

_PARTIAL = "part int, n long, sums binary, products binary"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


class Moments(NamedTuple):
    """Count, sums and the centred products of some vectors."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = self.sums / self.n - other.sums / other.n
        return Moments(n, self.sums + other.sums, self.products + other.products + np.outer(apart, apart) * (self.n / n * other.n))


def _of(vectors: np.ndarray) -> Moments:
    sums = vectors.sum(axis=0)
    centred = vectors - sums / len(vectors)
    return Moments(len(vectors), sums, centred.T @ centred)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _add(found: list[Moments], more: Moments) -> None:
    found[:] = [found[0] + more] if found else [more]


def moments(vectors: DataFrame, column: str, number: str) -> Moments | None:
    """The moments of an array column whose entries have the numpy type ``number``; None without rows."""
    names = ["part", "n", "sums", "products"]

    def row(part: int, found: list[Moments]) -> pa.RecordBatch:
        data = [[part], [found[0].n], [found[0].sums.tobytes()], [found[0].products.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(d, t) for d, t in zip(data, (pa.int32(), pa.int64(), pa.binary(), pa.binary()))], names)

    def read(n: int, sums: bytes, products: bytes) -> Moments:
        total = np.frombuffer(sums, number)
        return Moments(n, total, np.frombuffer(products).reshape(len(total), -1))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[Moments] = []
        part = 0
        for batch in batches:
            if batch.num_rows:
                part = batch.column(1)[0].as_py()
                _add(found, _of(_matrix(batch.column(0))))
        if found:
            yield row(part, found)

    def merge(table: pa.Table) -> pa.Table:
        found: list[Moments] = []
        for values in table.sort_by("n").to_pylist():
            _add(found, read(values["n"], values["sums"], values["products"]))
        return pa.Table.from_batches([row(table.column("part")[0].as_py(), found)])

    partial = vectors.select(column, (F.spark_partition_id() % _MERGED).alias("part")).mapInArrow(reduce, _PARTIAL)
    merged: list[Moments] = []
    for r in sorted(partial.groupBy("part").applyInArrow(merge, _PARTIAL).collect()):
        _add(merged, read(r["n"], r["sums"], r["products"]))
    return merged[0] if merged else None


def fixed_point(vector: Column) -> Column:
    return F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)


def _is_usable(vector: Column) -> Column:
    def bad(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def whiten(embeddings: DataFrame, wanted: int = 32, vector: str = "embedding") -> DataFrame:
    """One row for each vector and principal component, up to ``wanted``, as in ``WHITENED``.

    ``deviation`` is the vector's squared distance from the mean, in fixed-point steps and times the squared count (null
    beyond the range of a long); ``explained`` is the component's share of the variance; ``identity_error`` tells how far the
    covariance of all results is from the identity.

    Vectors that are null or empty or hold a null, infinite or undefined entry are left out, and so are those of
    another length than most.  Components without variance are left out too, so an empty table, a single vector or
    copies of one give no rows.  Repeated rows each count and get their own.
    """
    spark = embeddings.sparkSession
    usable = embeddings.select(F.col("vec_id").cast("long"), F.col(vector).alias("v")).where(_is_usable(F.col("v")))
    lengths = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], WHITENED)
    fitted = usable.where(F.size("v") == lengths[0]["length"]).select("vec_id", fixed_point(F.col("v")).alias("x"))

    whole = moments(fitted, "x", "int64")
    n, sums = whole.n, whole.sums
    covariance = whole.products / n
    total = float(np.trace(covariance))
    values, vectors = largest_eigenpairs(covariance, wanted)
    held = values > 1e-12 * total
    if total <= 0 or not held.any():
        return spark.createDataFrame([], WHITENED)
    turn = vectors[:, held] / np.sqrt(values[held])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            apart = _matrix(batch.column(1)) * n - sums
            scores = (apart / n) @ turn
            if np.square(apart.astype(float)).sum(axis=1).max() < 2**62:
                deviation = np.square(apart).sum(axis=1).tolist()
            else:
                exact = (sum(int(a) ** 2 for a in row) for row in apart)
                deviation = [d if d < 2**63 else None for d in exact]
            ends = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(deviation, pa.int64()), lists], ["vec_id", "deviation", "scores"])

    projected = fitted.mapInArrow(project, "vec_id long, deviation long, scores array<double>")
    result = moments(projected, "scores", "float64")
    error = float(np.abs(result.products / result.n - np.eye(turn.shape[1])).max())
    shares = F.array(*[F.lit(float(v / total)) for v in values[held]])
    return projected.select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
