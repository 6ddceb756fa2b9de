"""The queries over the stored tables: held-out accuracy of the classifiers, brute force for rule counts and secrets."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest

from postpulse.llm import queries


@pytest.mark.parametrize(("query", "label"), [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")])
def test_scores_of_held_out_documents(spark, data_root, query, label):
    tables = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(f"{label} IS NOT NULL").select("doc_id", label)
    rows = query(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = (np.array([r.score for r in rows if r[label] == value]) for value in (1, 0))
    assert len(good) > 20 and len(bad) > 20
    # The share of pairs in which the document with label 1 has the higher score.
    assert np.mean(good[:, None] > bad[None, :]) > 0.97
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.95


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(data_root, request):
    return os.path.join(data_root, request.param)


def _texts(spark, tables) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}


def test_rule_counts_against_brute_force(spark, tables):
    found = {r.doc_id: r for r in queries.host_quality(spark, tables).collect()}
    texts = _texts(spark, tables)
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        r = found[doc_id]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.kept and r.base_failed)


def test_secrets_against_plain_patterns(spark, tables):
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
    found = {r.doc_id: r for r in queries.secrets(spark, tables).collect()}
    for doc_id, text in _texts(spark, tables).items():
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert found[doc_id].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
