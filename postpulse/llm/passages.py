"""Remove passages that an earlier document already holds, found by fingerprints of runs of words.

The corpus up to a document is its reference.  The reference is indexed in blocks: each holds the
fingerprints of every run of ``window`` words of its documents.  Every run of a document is looked up in all
blocks.  Runs that are indexed under a smaller id and overlap or touch make up one factor, and every
word inside a factor is removed.  Factors carry no position in the reference.

Fingerprints have 64 bits: of n distinct runs in a corpus, about n * n / 2**65 pairs are taken for equal
by mistake.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.blocks import (
    BLOCK_BYTES, MESSAGE, answer, block_count, bucket_edges, messages, ordered_blocks, read_answers, texts_of,
)
from postpulse.llm.hashing import distinct, window_hashes, word_hashes

RESULT = "doc_id long, n_words long, n_removed long, kept string, spans array<struct<first_word: long, n_words: long>>"


def _ranks(table: pa.Table) -> np.ndarray:
    """Each document's place among the distinct ids; equal ids share it, and a missing id comes first."""
    ids = table.column("doc_id")
    known = np.array(ids.is_valid())
    values = np.array(ids.fill_null(0), np.int64)
    return np.where(known, 1 + np.unique(values, return_inverse=True)[1], 0)


def _index(table: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The block's distinct runs, the smallest rank that holds each, each run's place there, runs by document."""
    runs = [window_hashes(word_hashes(text), window) for text in texts_of(table)]
    sizes = [len(r) for r in runs]
    runs = np.concatenate(runs) if runs else np.empty(0, np.uint64)
    ranks = np.repeat(_ranks(table), sizes)
    keys, places = distinct(runs)
    smallest = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(smallest, places, ranks)
    return keys, smallest, places, sizes


def seen_in_earlier_block(keys: list[np.ndarray]) -> list[np.ndarray]:
    """For each key of each block, whether a block before it has the key as well."""
    sizes = [len(k) for k in keys]
    block = np.repeat(np.arange(len(keys)), sizes)
    found, places = distinct(np.concatenate(keys))
    first = np.full(len(found), len(keys))
    np.minimum.at(first, places, block)
    return np.split(first[places] < block, np.cumsum(sizes)[:-1])


def factors(indexed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each maximal stretch of words under indexed runs."""
    covered = np.zeros(len(indexed) + window + 1, np.int64)
    starts = np.flatnonzero(indexed)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + window, -1)
    inside = np.r_[0, np.cumsum(covered) > 0].astype(np.int8)
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2] - edges[::2]


def drop_repeated_passages(docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, kept, spans`` for every document.

    A word is removed if some ``window`` consecutive words around it also stand in a document with a
    smaller id.  ``kept`` joins the other words by one space; ``spans`` lists the removed stretches.
    Documents are judged on the input, not on what is left of earlier ones.  A null or blank text has no
    words; a missing id counts as smaller than all others, and rows with one id are not compared with
    each other.  An empty table gives an empty result.
    """
    count = block_count(docs, block_bytes)
    blocks = ordered_blocks(docs, count)

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        keys = _index(table, window)[0]
        edges = bucket_edges(keys, count)
        return messages(key[0].as_py(), [keys[a:b].tobytes() for a, b in zip(edges, edges[1:])])

    def parse(table: pa.Table, answers: pa.Table) -> pa.Table:
        keys, smallest, places, sizes = _index(table, window)
        before = read_answers(answers, np.diff(bucket_edges(keys, count)))
        indexed = before[places] | (smallest[places] < np.repeat(_ranks(table), sizes))
        n_words, n_removed, kept, spans, at = [], [], [], [], 0
        for text, size in zip(texts_of(table), sizes, strict=True):
            words = text.split()
            firsts, lengths = factors(indexed[at : at + size], window) if indexed[at : at + size].any() else ((), ())
            at += size
            n_words.append(len(words))
            n_removed.append(int(sum(lengths)))
            spans.append([{"first_word": int(a), "n_words": int(n)} for a, n in zip(firsts, lengths)])
            for first, length in zip(firsts[::-1], lengths[::-1]):
                del words[first : first + length]
            kept.append(b" ".join(words).decode())
        return pa.table({
            "doc_id": table.column("doc_id"), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "kept": pa.array(kept, pa.string()),
            "spans": pa.array(spans, pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
        })

    requests = blocks.groupBy("block").applyInArrow(ask, MESSAGE)
    answers = answer(requests, seen_in_earlier_block)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, RESULT)
