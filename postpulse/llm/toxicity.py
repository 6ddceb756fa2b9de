"""A toxicity classifier that does not mind which group a text speaks of.

The classifier is a logistic regression over the words of a text and their beginnings.  In training, each
labelled text that names a group is also read with that group swapped for another, and the difference
between the two scores is penalised.  A neutral mention of a group that insults often target therefore
scores no higher than the same sentence about any other group.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.labelled import Adam, sigmoid, training_sample

#: Groups of terms that a sentence can swap for each other and stay neutral.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"),
    ("muslims", "christians", "jews", "hindus", "atheists"), ("muslim", "christian", "jewish", "hindu", "atheist"),
    ("black", "white", "asian", "latino"), ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind"),
)

_NEXT_TERM = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
_ANY_TERM = re.compile(rf"\b({'|'.join(_NEXT_TERM)})\b", re.IGNORECASE)


def swap_identities(text: str) -> str:
    """The text with every identity term replaced by the next of its group, in lower case."""
    return _ANY_TERM.sub(lambda m: _NEXT_TERM[m[1].lower()], text)


def features(text: str) -> set[str]:
    """The text's distinct words, as they stand but in lower case, and their first four and six letters."""
    words = set(text.lower().split())
    return words.union([w[:4] + "*" for w in words], [w[:6] + "*" for w in words])


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        known = self.weights
        words = set(text.lower().split())
        found = {w for w in words if w in known}
        found.update(p for w in words if (p := w[:4] + "*") in known)
        found.update(p for w in words if (p := w[:6] + "*") in known)
        return float(sigmoid(np.float64(self.bias + sum(known[f] for f in sorted(found)))))

    def column(self, text: str = "text") -> Column:
        """The score of each text, 0 to 1; a null text counts as empty."""
        model = self

        @F.pandas_udf("double")
        def score(texts: pd.Series) -> pd.Series:
            return texts.map(lambda t: model.score(t or ""))

        return score(F.col(text))


def _choose_features(sample: DataFrame, most_features: int, least_docs: int) -> list[str]:
    """The features whose presence says most about the label, and every identity term that occurs."""
    listed = F.pandas_udf(lambda texts: texts.map(lambda t: sorted(features(t))), "array<string>")
    counts = sample.select("label", F.explode(listed("text")).alias("feature")).groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("docs")
    )
    totals = sample.agg(F.sum("label").alias("toxic"), F.count("*").alias("docs")).first()
    rate = (totals["toxic"] or 0) / max(1, totals["docs"])
    apart = F.abs(F.col("toxic") - F.lit(rate) * F.col("docs")) / F.sqrt("docs")
    named = F.col("feature").isin(list(_NEXT_TERM))
    rows = counts.where((F.col("docs") >= least_docs) | named).orderBy(named.desc(), apart.desc(), "feature").limit(most_features)
    return [r["feature"] for r in rows.collect()]


def train(
    docs: DataFrame, labels: DataFrame, most_rows: int = 12_000, most_features: int = 4_000, least_docs: int = 8,
    fairness: float = 1.0, ridge: float = 3e-3, steps: int = 300,
) -> ToxicityModel:
    """Learn from ``labels.toxic`` of documents that are not held out.

    At most ``most_rows`` labelled documents and ``most_features`` features are used, so the driver holds a
    bounded table.  ``fairness`` weighs the penalty on score changes under swapped identity terms.  Without
    any toxic example every text scores 0.
    """
    sample = training_sample(docs, labels, "toxic", most_rows).checkpoint()
    vocabulary = {f: i for i, f in enumerate(_choose_features(sample, most_features, least_docs))}

    def places(text: str) -> list[int]:
        return sorted(vocabulary[f] for f in features(text) if f in vocabulary)

    plain = F.pandas_udf(lambda texts: texts.map(places), "array<int>")
    swapped = F.pandas_udf(lambda texts: texts.map(lambda t: places(swap_identities(t)) if _ANY_TERM.search(t) else []), "array<int>")
    table = sample.select("label", plain("text").alias("plain"), swapped("text").alias("swapped")).toPandas()
    label = table["label"].to_numpy(np.float64)
    if not label.any():
        return ToxicityModel({}, -30.0)

    def matrix(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        return np.repeat(np.arange(len(lists)), lists.map(len)), np.concatenate([np.asarray(x, np.int64) for x in lists])

    (rows, columns), (rows2, columns2) = matrix(table["plain"]), matrix(table["swapped"])
    pairs = (table["swapped"].map(len) > 0).to_numpy()
    n, size = len(label), len(vocabulary)
    # Both classes weigh the same in total, as toxic texts are rare.
    share = np.where(label > 0, 0.5 / label.sum(), 0.5 / max(1, n - label.sum()))
    weights, bias = np.zeros(size), np.zeros(1)
    adam = Adam([weights, bias], 0.05)
    for _ in range(steps):
        sums = np.bincount(rows, weights[columns], n)
        error = (sigmoid(sums + bias) - label) * share
        change = np.where(pairs, sums - np.bincount(rows2, weights[columns2], n), 0) * 2 * fairness / max(1, pairs.sum())
        slope = np.bincount(columns, (error + change)[rows], size) - np.bincount(columns2, change[rows2], size)
        adam.step([slope + ridge * weights, np.array([error.sum()])])
    return ToxicityModel({f: float(weights[i]) for f, i in vocabulary.items()}, float(bias[0]))
