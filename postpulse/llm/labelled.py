"""Labelled documents for training: which are held out, and a bounded sample of the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for a fifth of all documents, fixed by their id; no model learns from their labels."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``text, label`` of at most ``most_rows`` labelled documents, drawn by a hash of their id."""
    drawn = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    drawn = drawn.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    # At most most_rows ids and labels are sent to each executor.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Gradient steps with a step size of its own for each parameter, after Kingma and Ba (2015)."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self.parameters, self.rate, self.steps = parameters, rate, 0
        self.means = [np.zeros_like(p) for p in parameters]
        self.squares = [np.zeros_like(p) for p in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        self.steps += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for p, g, m, s in zip(self.parameters, gradients, self.means, self.squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= scale * m / (np.sqrt(s) + 1e-8)
