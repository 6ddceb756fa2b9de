"""Personal data, the Merkle manifest and whitening against plain Python."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.llm import eigen, manifest, personal_data, whitening

# Made up for the test: no address, number or account belongs to anyone.
TEXTS = [
    "a@b.c_d@e.f x@y a@b.c.d..e@f.g", "1.2.3.4.5.6.7.8 300.1.1.1 0255.1.1.1 256.1.1.1 00000000000000000001.2.3.4",
    "é😀 +1 (555) 123-4567 😀 4111 1111 1111 1111- +1-2", "iban GB82 WEST 1234 5698 7654 32, not GB83 WEST 1234 5698 7654 32",
    "ssn 123-45-6789 but " + "z" * 60 + " 123-45-6789", "4111111111111111 " * 600, None, "", "a" * 3000 + "@", "x@y." + "b." * 20_000 + "c", "+" * 500 + "1" * 500,
]


def _luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return 13 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", _luhn),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= sum(c.isdigit() for c in m) <= 15),
}


def test_personal_data_against_plain_patterns(spark):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in personal_data.scan(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = [(kind, m.start(), m.end()) for kind, (pattern, valid) in RULES.items() for m in re.finditer(pattern, text or "") if valid(m[0])]
        assert [s for s in found[i] if s[0] in RULES] == want
    assert [s for s in found[3] if s[0] == "account"] == [("account", 5, 32)]
    # The same digits count as an insurance number only after a word that says so.
    assert [s for s in found[4] if s[0] == "insurance"] == [("insurance", 4, 15)]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 3}, {"a": 700, "b": 1, "": 256, "ü": 257, None: 5}])
def test_manifest_roots_and_proofs(spark, sizes):
    # ``tree`` and ``rank`` are also names that the operator uses itself.
    rows = [(i, g, f"{g}{i}", i) for g, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "n long, team string, tree string, rank long").repartition(5)
    proven = manifest.prove(table.withColumn("leaf", manifest.leaf(F.col("n"), F.col("team"))), "team", ["n"])
    found = proven.select("n", "team", "tree", "leaf", "subroot", "root", manifest.fold(F.col("leaf"), F.col("path")).alias("folded")).collect()

    def text(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    roots = {g: _tree([_hash(text(i), text(g)) for i in range(sizes[g])]) for g in groups}
    root = _tree([roots[g] for g in groups])
    assert len(found) == len(rows)
    assert all(r.subroot == roots[r.team] and r.root == r.folded == root for r in found)


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, lang string")
    proven = manifest.prove(rows.withColumn("leaf", manifest.leaf(F.col("doc_id"))), "lang", ["doc_id"])
    assert proven.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 3
    assert manifest.prove(rows.withColumn("leaf", manifest.leaf(F.col("doc_id"))).limit(0), "lang", ["doc_id"]).count() == 0


def test_eigenpairs_against_a_dense_solver():
    rng = np.random.default_rng(3)
    for matrix in (np.cov(rng.standard_normal((500, 40)).T), np.diag([3.0, 3, 3, 1, 0]), np.zeros((3, 3)), np.cov(rng.standard_normal((2, 30)).T)):
        values, vectors = eigen.largest_eigenpairs(matrix, 12)
        want = np.linalg.eigvalsh(matrix)[::-1][:12]
        assert np.allclose(values, want, rtol=0, atol=1e-12 * max(1, want[0]))
        assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-11)
        for shift in (0.5, 2.0):
            assert eigen.count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitening_against_numpy(spark):
    rng = np.random.default_rng(5)
    data = rng.standard_normal((300, 6)) @ np.diag([3, 2, 1, 1, 0.5, 0.2])
    odd = [None, [], [0.0] * 5 + [None], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(data)] + [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int").repartition(3)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table, 4).collect()}
    x = np.floor(data * 64).astype(int) + 1_000_000
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    scores = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    apart = x * 300 - x.sum(axis=0)
    assert set(found) == {(i, c) for i in range(300) for c in range(1, 5)}
    for c in range(1, 5):
        mine = np.array([found[i, c].whitened for i in range(300)])
        assert min(np.abs(mine - s * scores[:, c - 1]).max() for s in (1, -1)) < 1e-9
        assert found[0, c].explained == pytest.approx(values[::-1][c - 1] / values.sum())
    assert all(r.n == 300 and r.deviation == (apart[i] ** 2).sum() and r.identity_error < 1e-9 for (i, _), r in found.items())


def test_whitening_without_variance(spark):
    kind = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], kind)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], kind)).count() == 0
