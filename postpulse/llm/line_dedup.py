"""Keep one of all lines that are nearly the same, across a corpus.

1. Each line gets a MinHash signature over its character shingles.  Bands of the signature make keys that lines
   of enough similarity share with high probability.
2. Blocks of documents compare the keys of their distinct lines.  Only lines that share a key with a different
   line go on, with their text, each from one block.
3. The lines of each key are compared by exact Jaccard similarity.  A task starts at one line, takes out those
   like it, goes on from these, and so finds all that the lines of a key are linked to.  A very common key is
   dealt to many tasks.  One line of each group that they find then meets the others, and at last all lines of the
   key that are still in different components meet.
4. Similar pairs are joined to components, and of each component the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.blocks import BLOCK_BYTES, MESSAGE, bucket_edges, hashed_blocks, messages
from postpulse.llm.components import components
from postpulse.llm.hashing import distinct, mix, window_hashes
from postpulse.session import work_root

#: Characters in a shingle, and the signature's bands and the minima in each.
SHINGLE, BANDS, ROWS = 9, 11, 4
_BINS = BANDS * ROWS
#: Characters that are hashed together, that a task compares, and above which the lines of one key are split.
_SLICE, TASK_CHARS, KEY_CHARS = 1 << 18, 1 << 21, 1 << 18
_EMPTY = np.iinfo(np.uint64).max
#: Lines with fewer shingles would leave too many bins empty.
FEW = 45
#: Odd factors, each of which puts hashes in an order of its own.
_FACTORS = np.random.default_rng(11).integers(1, 2**63, _BINS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: What a line adds to the size of its block.
LINE_BYTES = 100


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)


def _slices(lines: list[str]) -> Iterator[tuple[int, list[str]]]:
    """The lines in parts that are hashed together, each with the number of its first line."""
    low = 0
    while low < len(lines):
        high, size = low, 0
        while high < len(lines) and (high == low or size < _SLICE):
            size += len(lines[high])
            high += 1
        yield low, lines[low:high]
        low = high


def shingles(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of a line and a hash, for each shingle; a line shorter than a shingle is one by itself."""
    lengths = np.array([len(line) for line in lines])
    firsts = np.cumsum(lengths + 1) - lengths - 1
    hashes = window_hashes(_codes("\n".join(lines)), SHINGLE)
    line = np.repeat(np.arange(len(lines)), lengths + 1)[: len(hashes)]
    whole = np.arange(len(hashes)) + SHINGLE <= (firsts + lengths)[line]
    short = np.flatnonzero(lengths < SHINGLE)
    own = [window_hashes(_codes(lines[i]), int(lengths[i])) for i in short]
    return np.r_[line[whole], short], np.concatenate([hashes[whole], *own])


def _binned(line: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """One row of ``_BINS`` minima for each line, from one hash a shingle: its high bits choose the bin.

    An empty bin takes the value of the next one that is filled, mixed with its distance.
    """
    minima = np.full(count * _BINS, _EMPTY, np.uint64)
    np.minimum.at(minima, line * _BINS + ((hashes >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).view(np.int64), hashes)
    minima = minima.reshape(-1, _BINS)
    rows, bins = np.nonzero(minima == _EMPTY)
    if len(rows):
        filled = np.tile(minima != _EMPTY, 2)
        ahead = np.where(filled, np.arange(2 * _BINS), 4 * _BINS)
        ahead = np.minimum.accumulate(ahead[:, ::-1], axis=1)[:, ::-1]
        source = ahead[rows, bins]
        minima[rows, bins] = mix(minima[rows, source % _BINS] + (source - bins).astype(np.uint64))
    return minima


def _independent(line: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One row of ``_BINS`` minima for each line, each over an order of its own, for lines that would leave bins empty."""
    firsts = np.flatnonzero(np.diff(line, prepend=-1))
    return np.stack([np.minimum.reduceat(hashes * factor, firsts) for factor in _FACTORS], axis=1)


def _bands(minima: np.ndarray, seed: int) -> np.ndarray:
    """``BANDS`` keys for each row of minima."""
    # A band takes every BANDS-th bin, as neighbouring bins may share a minimum.
    parts = minima.reshape(len(minima), ROWS, BANDS)
    mixed = np.full((len(minima), BANDS), np.arange(BANDS, dtype=np.uint64) + np.uint64(seed))
    for row in range(ROWS):
        mixed = mix(mixed * np.uint64(31) + parts[:, row])
    return mixed


def line_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The number of a line and a key, for each key of each line.

    Short lines have keys of another kind than long ones.  Those in between have both, so lines that may be similar always
    have keys of one kind.
    """
    owners, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for low, part in _slices(lines):
        line, hashes = shingles(part)
        order = np.argsort(line, kind="stable")
        line, hashes = line[order], hashes[order]
        sizes = np.bincount(line, minlength=len(part))
        for seed, chosen, minima in ((0, sizes >= 0.8 * FEW, _binned), (BANDS, sizes < FEW, _independent)):
            rows = np.flatnonzero(chosen)
            if len(rows):
                held = chosen[line]
                place = (np.cumsum(chosen) - 1)[line[held]]
                found = minima(place, hashes[held], len(rows)) if minima is _binned else minima(place, hashes[held])
                owners.append(np.repeat(low + rows, BANDS))
                keys.append(_bands(found, seed).ravel())
    return np.concatenate(owners), np.concatenate(keys)


def _text_lines(text: str | None) -> list[str]:
    """The lines of a text as they are compared: in lower case, without white space around them."""
    return [line.strip().lower() for line in (text or "").split("\n")]


def _distinct_lines(table: pa.Table) -> tuple[list[str], np.ndarray]:
    """The distinct lines of a block, and a hash that names each."""
    lines = list({line for text in table.column("text") for line in _text_lines(text.as_py()) if line})
    return lines, pd.util.hash_array(np.array(lines, object), categorize=False)


def _requests(table: pa.Table, buckets: int) -> list[bytes]:
    """For each bucket, the keys of a block's lines and the names of these lines."""
    lines, names = _distinct_lines(table)
    owners, keys = line_keys(lines)
    order = np.argsort(keys)
    keys, owners = keys[order], names[owners[order]]
    return [np.r_[keys[a:b], owners[a:b]].tobytes() for a, b in pairwise(bucket_edges(keys, buckets))]


def _shared_lines(table: pa.Table, answers: pa.Table) -> pa.Table:
    """``line, text, keys`` of each line that is this block's to send, with the keys it shares with other lines."""
    halves = [np.frombuffer(p, np.uint64).reshape(2, -1) for p in answers.column("payload").to_pylist()]
    keys, owners = np.concatenate(halves, axis=1) if halves else np.empty((2, 0), np.uint64)
    order = np.argsort(owners, kind="stable")
    keys, owners = keys[order].view(np.int64), owners[order]
    firsts = np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]) if len(owners) else np.empty(0, np.int64)
    lines, names = _distinct_lines(table)
    by_name = np.argsort(names)
    rows = by_name[np.searchsorted(names[by_name], owners[firsts])]
    return pa.table({
        "line": pa.array(names[rows].view(np.int64)), "text": pa.array([lines[r] for r in rows], pa.string()),
        "keys": pa.ListArray.from_arrays(pa.array(np.r_[firsts, len(keys)], pa.int32()), pa.array(keys)),
    })


def _shared_keys(table: pa.Table) -> pa.Table:
    """Of each block's keys in a bucket, those that different lines have, where this is the first block with the line."""
    table = table.sort_by("block")
    halves = [np.frombuffer(p, np.uint64).reshape(2, -1) for p in table.column("payload").to_pylist()]
    keys, lines = np.concatenate(halves, axis=1)
    _, key = distinct(keys)
    pairs, pair = distinct(mix(lines) + key.astype(np.uint64))
    block = np.repeat(np.arange(len(halves)), [h.shape[1] for h in halves])
    first = np.full(len(pairs), len(halves))
    np.minimum.at(first, pair, block)
    key_of = np.zeros(len(pairs), np.int64)
    key_of[pair] = key
    shared = (np.bincount(key_of, minlength=len(pairs))[key] > 1) & (first[pair] == block)
    ends = np.cumsum([0, *[h.shape[1] for h in halves]])
    payload = [np.r_[keys[a:b][shared[a:b]], lines[a:b][shared[a:b]]].tobytes() for a, b in pairwise(ends)]
    return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "payload": pa.array(payload, pa.binary())})


def similar_lines(docs: DataFrame, similarity: float = 0.8, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``line, root``: the hash of each line that is near a different one, and that of its component."""
    # A line takes the memory of its keys besides that of its text.
    size = F.octet_length("text") + LINE_BYTES * (F.length("text") - F.length(F.translate("text", "\n", "")) + 1)
    count = 1 + (docs.agg(F.sum(size)).first()[0] or 0) // block_bytes
    by_block = hashed_blocks(docs, count).groupBy("block")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return messages(key[0].as_py(), _requests(table, count))

    answers = by_block.applyInArrow(ask, MESSAGE).groupBy("bucket").applyInArrow(_shared_keys, MESSAGE)
    sent = by_block.cogroup(answers.groupBy("block")).applyInArrow(_shared_lines, "line long, text string, keys array<long>")
    # A line can come from several blocks, each with the keys for which it was the first.
    sent = sent.checkpoint()
    keyed = sent.select("line", F.length("text").cast("long").alias("chars"), F.explode("keys").alias("key"))
    texts = sent.groupBy("line").agg(F.first("text").alias("text"))
    return components(_similar_pairs(keyed, texts, similarity)).selectExpr("node AS line", "root")


def linked(groups: np.ndarray, lines: list[str], similarity: float) -> np.ndarray:
    """For each line, the first one of its component; similar lines of one group are linked."""
    root = np.arange(len(lines))
    parts = [(low + line, hashes) for low, part in _slices(lines) for line, hashes in [shingles(part)]]
    if not parts:
        return root
    line, hashes = (np.concatenate(p) for p in zip(*parts))
    # A shingle has one number in each group, so lines of all groups can be compared at the same time.
    known, shingle = distinct(mix(hashes) + mix(groups[line].astype(np.uint64)))
    held = np.sort(line * len(known) + shingle)
    line, shingle = np.divmod(held[np.diff(held, prepend=-1) > 0], len(known))
    sizes, spoken = np.bincount(line, minlength=len(lines)), np.zeros(len(known), bool)
    unlinked, rows = np.ones(len(lines), bool), root.copy()
    while len(rows):
        # Of each group, one line speaks, if possible one that is linked; the unlinked ones compare themselves with it.
        rows = rows[np.argsort(groups[rows] * 2 + unlinked[rows], kind="stable")]
        first = np.r_[True, np.diff(groups[rows]) != 0]
        speaker, rest = rows[first][np.cumsum(first) - 1][~first], rows[~first]
        speaks, stays = np.zeros(len(lines), bool), np.zeros(len(lines), bool)
        speaks[speaker], stays[rest] = True, True
        spoken[:] = False
        spoken[shingle[speaks[line]]] = True
        line, shingle = line[stays[line]], shingle[stays[line]]
        both = np.bincount(line[spoken[shingle]], minlength=len(lines))[rest]
        near = unlinked[rest] & (both >= similarity * (sizes[rest] + sizes[speaker] - both))
        root[rest[near]] = root[speaker[near]]
        unlinked[rest[near]] = False
        rows = rest[np.bincount(groups[rest], unlinked[rest])[groups[rest]] > 0]
    return root


def _compare(parts: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``key, a, b``: each line and the first one that it is linked to, among the lines of one key and part."""
    tasks = 1 + (parts.agg(F.sum("chars")).first()[0] or 0) // TASK_CHARS

    def link(table: pa.Table) -> pa.Table:
        keys, lines = table.column("key"), table.column("line")
        group = pd.MultiIndex.from_arrays([keys.to_numpy(), table.column("part").to_numpy()])
        root = linked(pd.factorize(group)[0], table.column("text").to_pylist(), similarity)
        rows = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"key": keys.take(rows), "a": lines.take(rows), "b": lines.take(root[rows])})

    with_text = parts.select("key", "part", "line").join(texts, "line")
    return with_text.groupBy(F.pmod(F.xxhash64("key", "part"), F.lit(tasks))).applyInArrow(link, "key long, a long, b long")


def _in_parts(keyed: DataFrame) -> DataFrame:
    """The rows with ``parts``, the number of parts that the lines of their key need, and the ``part`` of each.

    Lines that are alike share most of their keys.  Of the keys with the very same lines, one is enough.
    """
    held = keyed.groupBy("key").agg(F.bit_xor(F.xxhash64("line")).alias("lines"), F.count("*").alias("n"), F.sum("chars").alias("total"))
    keys = held.where("n > 1").groupBy("lines", "n").agg(F.min("key").alias("key"), (1 + F.first("total") / KEY_CHARS).cast("long").alias("parts"))
    return keyed.join(keys.select("key", "parts"), "key").withColumn("part", F.expr("pmod(xxhash64(line, key), parts)"))


def _apart(placed: DataFrame) -> DataFrame:
    """``key, part, line, chars``: parts in which all lines of a key meet that have different roots.

    Only the lines under a key's largest root do not all meet each other, so a key with few others needs few parts.
    """
    roots = placed.groupBy("key", "root").agg(F.sum("chars").alias("chars"))
    keys = roots.groupBy("key").agg(F.max(F.struct("chars", "root")).alias("most"), F.sum("chars").alias("total")).where("total > most.chars")
    counts = keys.select(
        "key", F.col("most.root").alias("main"), (1 + (F.col("total") - F.col("most.chars")) / KEY_CHARS).cast("long").alias("few"),
        (1 + F.col("most.chars") / KEY_CHARS).cast("long").alias("many"),
    )
    dealt = placed.join(counts, "key").withColumn("own", F.expr("if(root = main, few + pmod(xxhash64(line, key), many), pmod(xxhash64(line, key), few))"))
    met = dealt.withColumn("other", F.expr("explode(sequence(0, if(root = main, few, few + many) - 1))")).where("own <> other")
    return met.select("key", F.expr("least(own, other) * (few + many) + greatest(own, other)").alias("part"), "line", "chars")


def _similar_pairs(keyed: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: linked lines, enough of them to connect all similar lines that share a key."""
    dealt = _in_parts(keyed).checkpoint()
    found = _compare(dealt, texts, similarity).checkpoint()
    common = dealt.where("parts > 1").select("key", "line", "chars")
    if common.isEmpty():
        return found.select("a", "b")
    # The groups of a common key are mostly one, which a line of each shows without comparing the rest.
    heads = common.join(found.select("key", F.col("b").alias("line")), ["key", "line"], "left_semi").withColumn("root", F.col("line"))
    roots = components(found.union(_compare(_apart(heads), texts, similarity)).select("a", "b"))
    placed = common.join(roots.withColumnRenamed("node", "line"), "line", "left").withColumn("root", F.coalesce("root", "line"))
    return roots.selectExpr("node AS a", "root AS b").union(_compare(_apart(placed), texts, similarity).select("a", "b"))


def drop_similar_lines(docs: DataFrame, similarity: float = 0.8, block_bytes: int = BLOCK_BYTES, counts: bool = True) -> DataFrame:
    """The columns of ``docs`` with ``text`` left without repeated lines, and ``n_lines`` and ``n_removed``.

    The two counts take the place of columns of these names; without ``counts`` they are left out.

    Lines are compared in lower case and without white space around them.  Equal lines and lines linked by a
    similarity of at least ``similarity`` form a component, of which the first line stays: that of the smallest
    id, and within a text the uppermost.  Rows without an id come first.  Blank lines stay.  Every row stays,
    also one that has no lines left; a null text stays null.  Rows with one id keep the same line numbers.
    """
    work_root(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def names(texts: pd.Series) -> pd.Series:
        def of(text: str | None) -> np.ndarray:
            lines = np.array(_text_lines(text), object)
            return np.where(lines == "", 0, pd.util.hash_array(lines, categorize=False).view(np.int64))

        return texts.map(of, na_action=None)

    lines = docs.select("doc_id", F.posexplode(names("text")).alias("at", "line")).where("line <> 0").checkpoint()
    roots = similar_lines(docs, similarity, block_bytes)
    placed = lines.join(roots, "line", "left").select("doc_id", "at", F.coalesce("root", "line").alias("root"))
    firsts = placed.groupBy("root").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    extra = placed.join(firsts, "root").where(~F.struct("doc_id", "at").eqNullSafe(F.col("first")))
    dropped = extra.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("at").alias("_dropped"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.array_contains("_dropped", i), F.lit(False)))
    total = F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long")
    joined = docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    added = {"n_lines": total, "n_removed": F.coalesce(F.size("_dropped"), F.lit(0)).cast("long")} if counts else {}
    text = F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    columns = [(text if c == "text" else F.col(f"`{c}`")).alias(c) for c in docs.columns if c not in added]
    return joined.select(*columns, *[value.alias(name) for name, value in added.items()])
