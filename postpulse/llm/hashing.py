"""Vectorised fingerprints of words and of fixed-length runs of words or bytes.

A run's fingerprint is a polynomial over its symbols, taken as the difference of two prefix sums and
mixed to 64 bits, so all runs of one length cost a few array operations whatever the length.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; longer texts are hashed slice by slice, so memory stays bounded.
SLICE = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the polynomial's factor and of its inverse modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        _powers, _inverses = (
            np.cumprod(np.r_[np.uint64(1), np.full(size - 1, factor, np.uint64)])
            for factor in (np.uint64(_FACTOR), np.uint64(pow(_FACTOR, -1, 2**64)))
        )
    return _powers[:n], _inverses[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    powers, _ = _tables(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers[: len(codes)], out=sums[1:])
    return sums


def run_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprints of the runs ``[starts, ends)`` of the symbols behind ``sums``."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` consecutive symbols."""
    count = len(codes) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    sums = prefix_sums(codes)
    _, inverses = _tables(len(sums))
    return mix((sums[length:] - sums[:count]) * inverses[:count])


def byte_codes(data: bytes) -> np.ndarray:
    return _BYTE_CODES[np.frombuffer(data, np.uint8)]


def word_bounds(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words of UTF-8 text; ASCII white space separates words."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SEPARATOR[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit fingerprint for each word of UTF-8 text."""
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.empty(0, np.uint64)
    if len(data) <= SLICE:
        return run_hashes(prefix_sums(byte_codes(data)), starts, ends)
    parts, first = [], 0
    while first < len(starts):
        after = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE, "right")))
        low, high = int(starts[first]), int(ends[after - 1])
        sums = prefix_sums(byte_codes(data[low:high]))
        parts.append(run_hashes(sums, starts[first:after] - low, ends[first:after] - low))
        first = after
    return np.concatenate(parts)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys, and the place of each key among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return ordered[new], places
