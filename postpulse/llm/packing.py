"""Pack documents for training by power-of-two decomposition.

A document's token ids are cut, from the front, into pieces whose lengths are powers of two, the longest
first.  Each piece is a training sequence of its own: no sequence crosses documents and none needs padding.
Sequences of one length share a bucket, from which batches are drawn.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE cuts text into the stretches that it encodes one by one.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space as the pattern's ``\\s`` has it, in runs that are encoded on their own.
_LONG_SPACE = 10_000
_LONG_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG_SPACE)

PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long"

#: Pieces handed to Spark at once.
_ROWS = 4096


class Encoder:
    """Byte-level BPE from a file of lines ``<base64 bytes> <id>``, with the same ids as the tokenizer's own library.

    ``special`` gives texts that are one id wherever they stand.
    """

    def __init__(self, path: str, special: dict[str, int]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._special = special
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if len(text) < _LONG_SPACE or not _LONG_SPACES.search(text):
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        # The pattern looks back over all of a run of white space, for which a very long one leaves no room.
        parts = re.split(f"({'|'.join(map(re.escape, self._special))})", text) if self._special else [text]
        return np.concatenate([ids for part in parts for ids in self._long(part)])

    def _long(self, text: str) -> Iterator[np.ndarray]:
        """The ids of a text without special texts inside, cut around its long runs of white space."""
        at = 0
        for run in _LONG_SPACES.finditer(text):
            # A run's last character belongs to what follows it, if anything does.
            end = run.end() - (run.end() < len(text))
            yield self._encoding.encode_to_numpy(text[at:run.start()], allowed_special="all")
            yield self._whole.encode_to_numpy(text[run.start():end])
            at = end
        yield self._encoding.encode_to_numpy(text[at:], allowed_special="all")


def special_texts(path: str) -> dict[str, int]:
    """The texts that a tokenizer file in JSON adds to its vocabulary, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two up to ``longest``, in falling order, in as few parts as possible."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(longest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, ranks_path: str, longest: int = 2048, end_id: int = 1, special: dict[str, int] | None = None) -> DataFrame:
    """``doc_id, start, length, tokens, doc_tokens, bucket, sequence_id, offset``, one row per piece.

    ``tokens`` holds the piece's ids as little-endian 32-bit integers; ``start`` counts the document's ids
    before it.  Every document ends with ``end_id``, so a null or empty text gives one piece of that id
    alone.  ``sequence_id`` is unique within one run and ``offset`` always 0, as a sequence is one piece.
    ``longest`` must be a power of two.  ``special`` maps texts to the one id that stands for them.  ``ranks_path`` is a file that every executor can open.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path, special or {})
        columns: tuple[list, ...] = ([], [], [], [], [])

        def full() -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "start", "length", "tokens", "doc_tokens"])
            for c in columns:
                c.clear()
            return batch

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.ids(text.as_py() or "").astype("<u4").tobytes()
                ids += end_id.to_bytes(4, "little")
                start, total = 0, len(ids) // 4
                for length in piece_lengths(total, longest):
                    for column, value in zip(columns, (doc_id.as_py(), start, length, ids[4 * start : 4 * (start + length)], total)):
                        column.append(value)
                    start += length
                    if len(columns[0]) >= _ROWS:
                        yield full()
        yield full()

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.withColumns({
        "bucket": F.log2("length").cast("int"),
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    })


def pack_by(docs: DataFrame, folder: str, name: str = "byte_bpe_50k") -> DataFrame:
    """``pack`` with the tokenizer ``name`` of a folder that the driver and all executors can open."""
    return pack(docs, f"{folder}/{name}.tiktoken", special=special_texts(f"{folder}/{name}.json"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences with one folder per length, so that a batch reads equal lengths."""
    pieces.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
