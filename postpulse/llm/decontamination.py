"""Find benchmark items in documents, also where some of their words were changed.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks over a string and at every step writes the
word at hand, then moves on or stays, as a random bit drawn for the step and the word tells.  Two strings that are
a few edits apart soon walk in step again, so their embeddings differ in few places.  Sampling some places of the
embeddings of all windows, several times over, thus makes windows near an item share a key with it.  Every such
meeting is confirmed by the exact edit distance between the item and the words around the window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.hashing import mix, window_hashes, word_hashes

#: Places sampled for one key, keys drawn for each window, and benchmark items that one search looks for.
SAMPLED, KEYS, ITEMS_AT_ONCE = 5, 24, 20_000
#: Items with fewer words allow no edit at a similarity of 0.8 and are found by one hash of all their words.
_SHORT = 5
#: Text searched together, in bytes.
_BATCH = 1 << 20
_FILTER_BITS = 22

LEAKS = "doc_id long, item_id long, first_word long, n_words long, edits long"


def fewest_edits(item: list[int], words: list[int]) -> tuple[int, int]:
    """The least word edits that turn ``item`` into some stretch of ``words``, and where that stretch ends."""
    column = list(range(len(item) + 1))
    best = (column[-1], 0)
    for at, word in enumerate(words, 1):
        diagonal, column[0] = column[0], 0
        for i, own in enumerate(item, 1):
            diagonal, column[i] = column[i], min(diagonal + (own != word), column[i] + 1, column[i - 1] + 1)
        best = min(best, (column[-1], at))
    return best


class Embedding:
    """Keys of windows of ``size`` words: samples of their random walks, which take two steps for each word."""

    def __init__(self, size: int) -> None:
        self.size, self.stride = size, max(1, size // 4)
        rng = np.random.default_rng(size)
        self.samples = [np.sort(rng.choice(2 * size, min(SAMPLED, 2 * size), replace=False)) for _ in range(KEYS)]
        self.wanted = defaultdict(list)
        for key, steps in enumerate(self.samples):
            for step in steps:
                self.wanted[int(step)].append(key)

    def keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row of keys for each of ``KEYS`` samples; ``words`` needs a zero after its last word."""
        keys = np.repeat(np.arange(KEYS, dtype=np.uint64)[:, None] + np.uint64(self.size << 8), len(starts), 1)
        place, after = starts.copy(), np.minimum(starts + self.size, len(words) - 1)
        bits = words
        for step in range(max(self.wanted) + 1):
            if step % 64 == 0:
                bits = mix(bits + np.uint64(step + 1))
            if step in self.wanted:
                seen = np.where(place < after, words[place], np.uint64(0))
                for key in self.wanted[step]:
                    keys[key] = (keys[key] ^ seen) * np.uint64(0x9E3779B97F4A7C15)
                    keys[key] ^= keys[key] >> np.uint64(29)
            place += (bits[place] >> np.uint64(step % 64) & np.uint64(1)).astype(np.int64)
            np.minimum(place, after, out=place)
        return keys


class ItemIndex:
    """The keys of all windows of the benchmark items, by window size."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = 0.8, least_words: int = 1) -> None:
        self.items = [(i, w) for i, text in items if len(w := word_hashes((text or "").lower().encode())) >= least_words]
        self.similarity = similarity
        by_size = defaultdict(list)
        short = defaultdict(list)
        for number, (_, words) in enumerate(self.items):
            if len(words) < _SHORT and int((1 - similarity) * len(words) + 1e-9) == 0:
                short[len(words)].append((window_hashes(words, len(words))[0], number))
                continue
            # A window has between a third and two thirds of an item's words.  As windows begin every quarter
            # window in a document, two at least lie within any copy of the item.
            by_size[1 << (2 * len(words) // 3).bit_length() - 1].append(number)
        self.short = {size: (np.array([h for h, _ in found], np.uint64), np.array([n for _, n in found])) for size, pairs in short.items() if (found := sorted(pairs))}
        self.sizes = []
        for size, numbers in sorted(by_size.items()):
            embedding = Embedding(size)
            keys, sources = [], []
            for number in numbers:
                words = self.items[number][1]
                offsets = np.arange(len(words) - size + 1)
                keys.append(embedding.keys(np.r_[words, np.uint64(0)], offsets).ravel())
                sources.append(np.tile(np.c_[np.full(len(offsets), number), offsets], (KEYS, 1)))
            keys, sources = np.concatenate(keys), np.concatenate(sources)
            order = np.argsort(keys)
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[keys >> np.uint64(64 - _FILTER_BITS)] = True
            self.sizes.append((embedding, keys[order], sources[order], known))

    def candidates(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Distinct rows ``item number, word at which it would begin`` of windows that share a key with an item.

        ``places`` counts each text's words from 0, so what is found does not depend on the texts around it.
        """
        found = []
        for size, (hashes, numbers) in self.short.items():
            runs = window_hashes(words[:-1], size)
            low, high = np.searchsorted(hashes, runs, "left"), np.searchsorted(hashes, runs, "right")
            found += [np.c_[numbers[low[at] : high[at]], np.full(high[at] - low[at], at)] for at in np.flatnonzero(high > low)]
        for embedding, known_keys, sources, known in self.sizes:
            starts = np.flatnonzero(places[: max(0, len(words) - embedding.size)] % embedding.stride == 0)
            if not len(starts):
                continue
            keys = embedding.keys(words, starts)
            sample, window = np.nonzero(known[keys >> np.uint64(64 - _FILTER_BITS)])
            hits = keys[sample, window]
            low, high = np.searchsorted(known_keys, hits, "left"), np.searchsorted(known_keys, hits, "right")
            width = high - low
            rows = np.repeat(low, width) + np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width)
            found.append(np.c_[sources[rows, 0], np.repeat(starts[window], width) - sources[rows, 1]])
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)

    def search_all(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """``search`` in parts of bounded size."""
        first, size = 0, 0
        for at, text in enumerate(texts, 1):
            size += len(text)
            if size >= _BATCH or at == len(texts):
                yield from ((first + found, *rest) for found, *rest in self.search(texts[first:at]))
                first, size = at, 0

    def search(self, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """``text number, item id, first word, words, edits`` for each item and text, the best place of each."""
        parts = [word_hashes(t.lower().encode()) for t in texts]
        bounds = np.cumsum([0, *map(len, parts)])
        words = np.concatenate([*parts, np.zeros(1, np.uint64)])
        places = np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for number, start in self.candidates(words, places).tolist():
            item_id, item = self.items[number]
            slack = int((1 - self.similarity) * len(item) + 1e-9)
            middle = min(max(0, start + len(item) // 2), len(words) - 2)
            text = int(np.searchsorted(bounds, middle, "right")) - 1
            if best.get((text, number), (1,))[0] == 0:
                continue
            low, high = max(start - slack, int(bounds[text])), min(start + len(item) + slack, int(bounds[text + 1]))
            if low <= start and start + len(item) <= high and np.array_equal(words[start : start + len(item)], item):
                edits, end = 0, start + len(item) - low
            else:
                around = words[low:high].tolist()
                # Every word of the item that is missing there costs an edit.
                if sum(w not in around for w in item.tolist()) > slack:
                    continue
                edits, end = fewest_edits(item.tolist(), around)
            if edits <= slack:
                place = (edits, max(low, low + end - len(item)) - int(bounds[text]))
                best[text, number] = min(best.get((text, number), place), place)
        for (text, number), (edits, first) in best.items():
            yield text, self.items[number][0], first, len(self.items[number][1]), edits


def item_indexes(benchmark: DataFrame, similarity: float, least_words: int) -> Iterator[ItemIndex]:
    """The benchmark in parts of about ``ITEMS_AT_ONCE`` items, each small enough to send to every task."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").distinct()
    parts = -(-items.count() // ITEMS_AT_ONCE)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        yield ItemIndex([(r["item_id"], r["text"]) for r in rows], similarity, least_words)


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 1) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, edits``: each document and benchmark item that it holds.

    An item is held if some stretch of the document turns into it with at most ``1 - similarity`` edits for each
    word of the item, letter case aside.  Short items are thus found word for word.  Items with fewer than
    ``least_words`` words, null ones included, are not looked for.  The place is that of the best match.  A document's
    row is searched whether or not its id is null or repeated.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for index in item_indexes(benchmark, similarity, least_words):

        def search(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                rows = [(ids[at], *rest) for at, *rest in index.search_all(batch.column(1).to_pylist())]
                columns = zip(*rows) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "first_word", "n_words", "edits"])

        found = found.union(texts.mapInArrow(search, LEAKS))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, least_words: int = 5) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item in the sense of ``find_leaks``.

    Items with fewer than ``least_words`` words drop no document, as ordinary text holds them by chance.
    """
    for index in item_indexes(benchmark, similarity, least_words):
        docs = docs.where(~_holds_item(index)(F.col("text")))
    return docs


def _holds_item(index: ItemIndex):
    @F.pandas_udf("boolean")
    def holds(texts: pd.Series) -> pd.Series:
        found = np.zeros(len(texts), bool)
        found[[at for at, *_ in index.search_all([t or "" for t in texts])]] = True
        return pd.Series(found)

    return holds
