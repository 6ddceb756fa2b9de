"""Remove byte strings that occur more than once in a corpus, with suffix arrays.

A suffix array brings equal strings together: strings that start at neighbouring suffixes are equal as far as
their common prefix reaches.  Sorting a whole corpus that way would be wasteful, as most of it is unique, so the
work is done in three passes over blocks of documents.

1. Every string of ``length`` bytes has an anchor, the stretch of ``ANCHOR`` bytes in it with the smallest hash.
   Equal strings have equal anchors.  Strings in a row with one anchor form a passage; blocks compare the
   hashes of anchors and passages.  A passage that occurs twice is repeated, and an anchor that occurs once has
   no repeated string.
2. What is left are passages that share an anchor but differ somewhere.  Each block builds the suffix array of
   its own ones, which groups their equal strings, and compares one hash for each distinct string with the others.
3. Each document is cut by both answers.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.blocks import (
    BLOCK_BYTES, MESSAGE, answer, block_count, bucket_edges, hashed_blocks, messages, read_answers, texts_of,
)
from postpulse.llm.hashing import byte_codes, distinct, prefix_sums, run_hashes, window_hashes

ANCHOR = 32
#: The bit of a string's name that says that its block has it more than once.
_TWICE = np.uint64(1)
#: String starts of a document that are looked at together.
_SLICE = 1 << 18

RESULT = "doc_id long, n_bytes long, n_removed long, kept binary, spans array<struct<first_byte: long, n_bytes: long>>"


# --- Suffix arrays -------------------------------------------------------------------------------------------


def eight_bytes(text: np.ndarray, beyond: int) -> np.ndarray:
    """The eight bytes from each place, as a number that sorts as they do; ``beyond`` zeros follow the text."""
    padded = np.r_[text, np.zeros(beyond + 8, np.uint8)]
    numbers = padded[:-8].astype(np.uint64)
    for step in range(1, 8):
        numbers <<= np.uint64(8)
        numbers |= padded[step : step - 8]
    return numbers


def sort_directly(words: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` by the ``depth`` bytes from each, given ``eight_bytes``; only ties are read further."""
    keys = words[places]
    order = np.argsort(keys)
    places, keys = places[order], keys[order]
    group = np.cumsum(np.r_[False, keys[1:] != keys[:-1]])
    tied = np.arange(len(places))
    for offset in range(8, depth, 8):
        inner = group[1:] == group[:-1]
        open_ = np.r_[inner, False] | np.r_[False, inner]
        tied, group = tied[open_], group[open_]
        if not len(tied):
            break
        keys = words[places[tied] + offset]
        differ = (keys[1:] != keys[:-1]) & (group[1:] == group[:-1])
        if not differ.any():
            continue
        # Only the groups that part here are sorted again.
        parting = np.zeros(group[-1] + 1, bool)
        parting[group[1:][differ]] = True
        part = np.flatnonzero(parting[group])
        order = part[np.lexsort((keys[part], group[part]))]
        places[tied[part]], keys[part] = places[tied[order]], keys[order]
        group = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]) | (group[1:] != group[:-1])])
    return places


def suffix_array(text: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``text`` in order of their first ``depth`` bytes, by two-stage sorting.

    ``words`` is ``eight_bytes(text, depth)``.

    Only suffixes smaller than their successor, the suffix one byte on, are sorted directly.  The others are
    induced: a scan over the buckets of first bytes, from the smallest, puts each one in place when its successor
    is reached.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    # A suffix compares with its successor as the first two unlike neighbours from it on do; at the end it is larger.
    rises = np.flatnonzero(text[1:] != text[:-1])
    ahead = np.repeat(np.r_[text[rises] < text[rises + 1], False], np.diff(np.r_[0, rises + 1, n]))
    direct = sort_directly(words, np.flatnonzero(ahead), depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    parts = []
    for byte in range(256):
        run, at = induced[byte], 0
        while at < len(run):  # a run of one byte induces its own bucket, one step back at a time
            before = run[at][run[at] > 0] - 1
            before = before[text[before] == byte]
            if len(before):
                run.append(before)
            at += 1
        bucket = np.concatenate([*run, direct[bounds[byte] : bounds[byte + 1]]])
        induced[byte] = []
        parts.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        order = np.argsort(text[before], kind="stable")
        before = before[order]
        firsts = text[before]
        for part in np.split(before, np.flatnonzero(firsts[1:] != firsts[:-1]) + 1) if len(before) else []:
            induced[text[part[0]]].append(part)
    return np.concatenate(parts)


def equal_neighbours(words: np.ndarray, ordered: np.ndarray, length: int) -> np.ndarray:
    """For each suffix but the first, whether its common prefix with the one before has ``length`` bytes or more."""
    equal = np.ones(max(0, len(ordered) - 1), bool)
    live = np.arange(len(equal))
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = words[ordered[live] + offset] == words[ordered[live + 1] + offset]
        equal[live[~same]] = False
        live = live[same]
    return equal


# --- Passages ------------------------------------------------------------------------------------------------


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    n = len(values)
    rows = np.empty(-(-n // width) * width, np.uint64)
    rows[:n] = values
    rows[n:] = np.iinfo(np.uint64).max
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], behind[width - 1 : n])


def _passages(data: bytes, length: int) -> list[tuple[np.ndarray, ...]]:
    """``anchor, passage hash, first start, last start + 1`` of each passage of a document."""
    parts = []
    place_bits = np.uint64((1 << 24) - 1)
    for low in range(0, len(data) - length + 1, _SLICE):
        codes = byte_codes(data[low : low + _SLICE + length - 1])
        hashes = window_hashes(codes, ANCHOR)
        # The place in the low bits makes the first of equal hashes the smallest.
        least = sliding_minimum((hashes & ~place_bits) | np.arange(len(hashes), dtype=np.uint64), length - ANCHOR + 1)
        places = (least & place_bits).view(np.int64)
        cuts = np.flatnonzero(places[1:] != places[:-1]) + 1
        starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [len(places)]])
        parts.append((hashes[places[starts]], run_hashes(prefix_sums(codes), starts, ends + length - 1), starts + low, ends + low))
    return parts


class _Block:
    """The passages of a block's documents, and its request about their distinct hashes."""

    def __init__(self, table: pa.Table, length: int, buckets: int) -> None:
        self.texts, self.length = list(texts_of(table)), length
        parts, doc = [], []
        for i, text in enumerate(self.texts):
            for part in _passages(text, length) if len(text) >= length else []:
                parts.append(part)
                doc.append(np.full(len(part[0]), i))
        empty = np.empty(0, np.int64)
        self.anchor, self.passage, self.start, self.end = (np.concatenate(c) for c in zip(*parts)) if parts else (empty.astype(np.uint64),) * 2 + (empty,) * 2
        self.doc = np.concatenate(doc) if doc else empty
        # A passage's hash follows from its text and so does its anchor: distinct passages, in order of anchors.
        order = np.lexsort((self.passage, self.anchor))
        new = np.ones(len(order), bool)
        new[1:] = (self.passage[order][1:] != self.passage[order][:-1]) | (self.anchor[order][1:] != self.anchor[order][:-1])
        self.first = order[new]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.cumsum(new) - 1
        self.edges = bucket_edges(self.anchor[self.first], buckets)

    def request(self) -> list[bytes]:
        first = [self.first[a:b] for a, b in pairwise(self.edges)]
        return [np.r_[self.anchor[f], self.passage[f]].tobytes() for f in first]

    def read(self, answers: pa.Table) -> None:
        """Set which passages are repeated as a whole, and which distinct ones share their anchor with another."""
        flags = read_answers(answers, 2 * np.diff(self.edges))
        mixed, repeated = [], []
        for a, b in pairwise(self.edges):
            mixed.append(flags[2 * a : a + b])
            repeated.append(flags[a + b : 2 * b])
        self.mixed = np.concatenate(mixed)
        self.repeated = (np.concatenate(repeated) | (np.bincount(self.place, minlength=len(self.first)) > 1))[self.place]

    def strings(self) -> None:
        """Find the strings of the passages that share an anchor, each distinct passage once.

        ``owner`` and ``start_of`` place each string and ``name`` is its hash; ``regions`` are the bytes they cover.
        """
        chosen = np.sort(self.first[self.mixed])
        # Passages that follow each other are joined, so that the bytes after them are taken once.
        apart = np.ones(len(chosen), bool)
        apart[1:] = (self.doc[chosen][1:] != self.doc[chosen][:-1]) | (self.start[chosen][1:] != self.end[chosen][:-1])
        heads = chosen[apart]
        tails = chosen[np.r_[apart[1:], True][: len(chosen)]]
        self.regions = [self.texts[self.doc[h]][self.start[h] : self.end[t] + self.length - 1] for h, t in zip(heads, tails)]
        self.counts = self.end[tails] - self.start[heads]
        self.steps = np.arange(self.counts.sum()) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.owner = np.repeat(self.doc[heads], self.counts)
        self.start_of = np.repeat(self.start[heads], self.counts) + self.steps
        names = [window_hashes(byte_codes(r), self.length) for r in self.regions]
        self.name = np.concatenate(names) if names else np.empty(0, np.uint64)

    def distinct_strings(self) -> np.ndarray:
        """The name of each distinct string, in order; the lowest bit is set if the block has the string twice.

        Neighbours in the suffix array whose common prefix is long enough are one string.
        """
        text = np.frombuffer(b"".join(self.regions), np.uint8)
        at = np.cumsum([0, *map(len, self.regions)])[:-1]
        number = np.full(len(text), -1, np.int64)
        number[np.repeat(at, self.counts) + self.steps] = np.arange(len(self.steps))
        words = eight_bytes(text, self.length)
        ordered = suffix_array(text, words, self.length)
        ordered = ordered[number[ordered] >= 0]
        new = np.r_[True, ~equal_neighbours(words, ordered, self.length)][: len(ordered)]
        twice = np.diff(np.r_[np.flatnonzero(new), len(new)]) > 1 if len(new) else np.empty(0, bool)
        return np.sort(self.name[number[ordered[new]]] & ~_TWICE | twice)


def _compare_passages(requests: list[np.ndarray]) -> list[np.ndarray]:
    """For each block's distinct passages: does another passage share the anchor, and has another block the passage?"""
    halves = [np.split(r, 2) for r in requests]
    _, anchor = distinct(np.concatenate([h[0] for h in halves]))
    passages, passage = distinct(np.concatenate([h[1] for h in halves]))
    anchor_of = np.zeros(len(passages), np.int64)
    anchor_of[passage] = anchor
    mixed = np.bincount(anchor_of, minlength=len(passages))[anchor] > 1
    repeated = np.bincount(passage)[passage] > 1
    cuts = np.cumsum([len(h[0]) for h in halves])[:-1]
    return [np.r_[m, r] for m, r in zip(np.split(mixed, cuts), np.split(repeated, cuts))]


def _repeated(names: list[np.ndarray]) -> list[np.ndarray]:
    """For each block's distinct strings, whether the block has the string twice or another block has it too."""
    joined = np.concatenate(names)
    found, places = distinct(joined & ~_TWICE)
    again = (np.bincount(places) > 1)[places] | (joined & _TWICE > 0)
    return np.split(again, np.cumsum([len(n) for n in names])[:-1])


def drop_repeated_strings(docs: DataFrame, length: int = 400, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, kept, spans`` for every row.

    A byte of the UTF-8 text is removed if some ``length`` bytes around it also start anywhere else, in the
    same text or another one, overlaps included.  All copies go, the first one too.  Texts are judged on the
    input.  ``kept`` joins the other bytes, which need not be valid UTF-8; ``spans`` lists the removed
    stretches.  A null text is empty, and rows with one id or none are compared like all others.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    count = block_count(docs, block_bytes)
    blocks = hashed_blocks(docs, count)

    def ask_passages(key: tuple, table: pa.Table) -> pa.Table:
        return messages(key[0].as_py(), _Block(table, length, count).request())

    def ask_strings(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length, count)
        block.read(answers)
        block.strings()
        names = block.distinct_strings()
        return messages(key[0].as_py(), [names[a:b].tobytes() for a, b in pairwise(bucket_edges(names, count))])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        second = np.array(answers.column("second"), bool)
        block = _Block(table, length, count)
        block.read(answers.filter(pa.array(~second)))
        block.strings()
        names, places = distinct(block.name & ~_TWICE)
        again = read_answers(answers.filter(pa.array(second)), np.diff(bucket_edges(names, count)))[places]
        # Repeated stretches as first and last start, by document: whole passages, and single strings.
        owner = np.r_[block.doc[block.repeated], block.owner[again]]
        first = np.r_[block.start[block.repeated], block.start_of[again]]
        after = np.r_[block.end[block.repeated], block.start_of[again] + 1] + length - 1
        order = np.lexsort((first, owner))
        owner, first, after = owner[order], first[order], after[order]
        bounds = np.searchsorted(owner, np.arange(len(block.texts) + 1))
        sizes, removed, kept, spans = [], [], [], []
        for text, (a, b) in zip(block.texts, pairwise(bounds)):
            reach = np.maximum.accumulate(after[a:b])
            new = np.ones(b - a, bool)
            new[1:] = first[a:b][1:] > reach[:-1]
            starts, ends = first[a:b][new].tolist(), reach[np.r_[new[1:], True][: b - a]].tolist()
            sizes.append(len(text))
            removed.append(sum(ends) - sum(starts))
            kept.append(b"".join(text[x:y] for x, y in zip([0, *ends], [*starts, len(text)])))
            spans.append([{"first_byte": x, "n_bytes": y - x} for x, y in zip(starts, ends)])
        return pa.table({
            "doc_id": table.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary()),
            "spans": pa.array(spans, pa.list_(pa.struct([("first_byte", pa.int64()), ("n_bytes", pa.int64())]))),
        })

    by_block = blocks.groupBy("block")
    first = answer(by_block.applyInArrow(ask_passages, MESSAGE), _compare_passages)
    second = answer(by_block.cogroup(first.groupBy("block")).applyInArrow(ask_strings, MESSAGE), _repeated)
    both = first.selectExpr("*", "false AS second").union(second.selectExpr("*", "true AS second"))
    return by_block.cogroup(both.groupBy("block")).applyInArrow(cut, RESULT)
