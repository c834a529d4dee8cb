"""Vectorised hashing of words, on Arrow text columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint64) + 1
_LOWER[0x41:0x5B] += 32
_POWERS: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; kept for later calls."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if len(have) <= 1 << 21:
            _POWERS[base] = have
    return have


def slices(column: pa.Array, limit: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column that hold about ``limit`` bytes each; one longer text is a range of its own."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        before = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield start, stop
        start = stop


def as_text(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One plain string array, with nulls as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.large_string()), "")


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order: their hashes, starts and lengths in the bytes, each text's offset, and the bytes.

    Words are runs of bytes other than space, tab, line feed, vertical tab,
    form feed and carriage return; A-Z count as a-z.  ``texts`` comes from
    ``as_text``.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(bounds[0]), int(bounds[-1])
    if first == last:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.uint8)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    bounds = bounds - first
    word = ~_BLANK[data]
    edge = np.zeros(len(data) + 1, bool)  # a text begins here
    edge[bounds] = True
    starts = word.copy()
    starts[1:] &= ~word[:-1] | edge[1:-1]
    ends = word.copy()
    ends[:-1] &= ~word[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * _powers(_BASE, len(data))[:len(data)], out=sums[1:])
    found = mix((sums[ends + 1] - sums[starts]) * _powers(_INVERSE, len(data))[starts])
    return found, starts, ends + 1 - starts, np.searchsorted(starts, bounds).astype(np.int64), data


def lower_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z."""
    return (_LOWER - np.uint64(1)).astype(np.uint8)[data]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of ``texts`` in order, and the offsets at which each text's words begin."""
    hashes, _, _, offsets, _ = words(texts)
    return hashes, offsets


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of each given length, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
