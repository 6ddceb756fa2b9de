"""A quality classifier by attention-based multiple-instance learning.

Only whole documents have labels, while a document's faults often sit in a few passages.  Every passage is
encoded by a small network.  Gated attention, learned from the document labels alone, weighs the passages,
and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.labelled import Adam, sigmoid, training_sample

#: Bytes in a passage.
PASSAGE = 512
#: Bytes of a text that are counted at once.
_SLICE = PASSAGE << 10

#: Kinds of characters; other ASCII is of kind 0.
_KINDS = ("", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "#*$%&|<>", "'\"()[]{}-")
_KIND = np.zeros(256, np.int64)
for _i, _characters in enumerate(_KINDS):
    _KIND[list(_characters.encode())] = _i
_KIND[128:] = len(_KINDS)
_N_KINDS = len(_KINDS) + 1
_WIDTH = _N_KINDS * _N_KINDS


def passages(text: str) -> np.ndarray:
    """One row for each passage: how often each kind of character follows each other kind, as shares."""
    data = np.frombuffer(text.encode() or b"\n", np.uint8)
    parts = []
    for low in range(0, len(data), _SLICE):
        kinds = _KIND[data[max(0, low - 1) : low + _SLICE]]
        if low == 0:
            kinds = np.r_[_KIND[10], kinds]
        pairs = kinds[:-1] * _N_KINDS + kinds[1:]
        place = np.arange(len(pairs)) // PASSAGE
        counts = np.bincount(place * _WIDTH + pairs, minlength=(place[-1] + 1) * _WIDTH).reshape(-1, _WIDTH)
        parts.append(np.sqrt(counts / counts.sum(1, keepdims=True)).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class QualityModel:
    """``encode, encode_bias, content, gate, attend, out, out_bias``: the layers' weights."""

    layers: list[np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """The score of each document whose passages begin at ``starts``, and what the gradients need."""
        encode, encode_bias, content, gate, attend, out, out_bias = self.layers
        h = np.tanh(x @ encode + encode_bias)
        c, g = np.tanh(h @ content), sigmoid(h @ gate)
        energy = np.exp(np.clip((c * g) @ attend, -30, 30))
        doc = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        weight = energy / np.add.reduceat(energy, starts)[doc]
        pooled = np.add.reduceat(weight[:, None] * h, starts, axis=0)
        return sigmoid(pooled @ out + out_bias), h, c, g, weight, pooled, doc

    def gradients(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        _, _, content, gate, attend, out, _ = self.layers
        score, h, c, g, weight, pooled, doc = self.forward(x, starts)
        error = (score - label) / len(label)
        to_pooled = error[:, None] * out
        to_weight = (to_pooled[doc] * h).sum(1)
        to_energy = weight * (to_weight - np.add.reduceat(weight * to_weight, starts)[doc])
        to_c = to_energy[:, None] * attend * g * (1 - c * c)
        to_g = to_energy[:, None] * attend * c * g * (1 - g)
        to_h = (weight[:, None] * to_pooled[doc] + to_c @ content.T + to_g @ gate.T) * (1 - h * h)
        return [x.T @ to_h, to_h.sum(0), h.T @ to_c, h.T @ to_g, (c * g).T @ to_energy, pooled.T @ error, np.array([error.sum()])]

    def score(self, text: str) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))[0][0])

    def column(self, text: str = "text") -> Column:
        """The score of each text, 0 to 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: model.score(t or ""))

        return score(F.col(text))


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 8_000, rounds: int = 12, hidden: int = 24, seed: int = 7) -> QualityModel:
    """Learn from ``labels.quality`` of at most ``most_rows`` documents that are not held out.

    Passages are encoded on the executors; the driver gets a bounded table of them and fits the network.
    Without labelled documents the untrained network scores every text 0.5.
    """
    rng = np.random.default_rng(seed)

    def layer(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    half = hidden // 2
    model = QualityModel([layer(_WIDTH, hidden), np.zeros(hidden), layer(hidden, half), layer(hidden, half), layer(half), np.zeros(hidden), np.zeros(1)])
    encoded = F.pandas_udf(lambda texts: texts.map(lambda t: passages(t).tobytes()), "binary")
    table = training_sample(docs, labels, "quality", most_rows).select("label", encoded("text").alias("passages")).toPandas()
    bags = [np.frombuffer(p, np.float32).reshape(-1, _WIDTH) for p in table["passages"]]
    label = table["label"].to_numpy(np.float64)
    adam = Adam(model.layers, 0.01)
    for _ in range(rounds):
        order = rng.permutation(len(bags))
        for batch in np.array_split(order, -(-len(order) // 64)) if len(order) else []:
            starts = np.r_[0, np.cumsum([len(bags[i]) for i in batch])[:-1]]
            adam.step(model.gradients(np.concatenate([bags[i] for i in batch]).astype(np.float64), starts, label[batch]))
    return model
