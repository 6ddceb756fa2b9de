"""Compare what documents contain across blocks of documents, without pairing documents.

Documents are grouped into blocks that fit a task.  Each block sends the distinct fingerprints of what
it holds, dealt into buckets by their leading bits; a bucket sees a fingerprint at most once a block,
however many documents of that block share it, so a passage that a third of a corpus repeats loads no
bucket.  The bucket answers with packed bits in the order of the request.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text in a block.  A task holds one block and about ten times its size in arrays; raise it with the
#: executors' memory, as the number of requests grows with the square of the number of blocks.
BLOCK_BYTES = 16 << 20

MESSAGE = "block int, bucket int, payload binary"


def text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def block_count(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> int:
    return 1 + text_bytes(docs) // block_bytes


def ordered_blocks(docs: DataFrame, count: int) -> DataFrame:
    """``block, doc_id, text`` where a later block holds larger ids; documents without an id come first."""
    shares = [i / count for i in range(1, count)]
    bounds = np.array(sorted({int(b) for b in docs.approxQuantile("doc_id", shares, 0.1 / count)} if shares else []), np.int64)

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        known = ids.notna()
        found = np.zeros(len(ids), np.int32)
        found[known] = np.searchsorted(bounds, ids[known].astype("int64"), "left")
        return pd.Series(found)

    return docs.select(block_of("doc_id").alias("block"), "doc_id", "text")


def hashed_blocks(docs: DataFrame, count: int) -> DataFrame:
    """``block, doc_id, text`` with documents dealt evenly, in no order."""
    return docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int").alias("block"), "doc_id", "text")


def bucket_edges(sorted_keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins and ends in sorted 64-bit keys that are dealt out by leading bits."""
    firsts = np.array([(b << 64) // buckets for b in range(1, buckets)], np.uint64)
    return np.r_[0, np.searchsorted(sorted_keys, firsts, "left"), len(sorted_keys)]


def messages(block: int, payloads: list[bytes]) -> pa.Table:
    sent = [(b, p) for b, p in enumerate(payloads) if p]
    return pa.table({
        "block": pa.array([block] * len(sent), pa.int32()),
        "bucket": pa.array([b for b, _ in sent], pa.int32()),
        "payload": pa.array([p for _, p in sent], pa.binary()),
    })


def answer(requests: DataFrame, judge: Callable[[list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """Let each bucket judge the keys of all blocks together.

    ``judge`` gets one array of 64-bit keys a block, in the order of the blocks, and returns as many
    boolean arrays.
    """

    def decide(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        flags = judge([np.frombuffer(p, np.uint64) for p in table.column("payload").to_pylist()])
        payload = pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "payload": payload})

    return requests.groupBy("bucket").applyInArrow(decide, MESSAGE)


def read_answers(table: pa.Table, counts: np.ndarray) -> np.ndarray:
    """The answers of all buckets, in the order of the request; ``counts`` has the flags of each bucket."""
    by_bucket = dict(zip(table.column("bucket").to_pylist(), table.column("payload").to_pylist(), strict=True))
    parts = [np.unpackbits(np.frombuffer(by_bucket[b], np.uint8), count=n) for b, n in enumerate(counts) if n]
    return np.concatenate(parts).astype(bool) if parts else np.empty(0, bool)


def texts_of(table: pa.Table) -> Iterator[bytes]:
    """The UTF-8 bytes of every text, one at a time; a null text is empty."""
    column = table.column("text").cast(pa.large_binary())
    for value in column:
        yield value.as_py() or b""
