"""Whole columns of text as byte arrays, so that tasks tokenise and hash with numpy.

A *word* is a run of bytes other than space and the control characters 9 to 13, with
A-Z read as a-z.  All of these are single bytes in UTF-8, so nothing needs decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False

# Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PIECE_BYTES = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers evenly; different inputs stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each ordered pair of hashes."""
    return mix(first * np.uint64(3) + mix(second))


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows with about ``size`` bytes.

    A null counts as empty text.  A text is never divided, so a piece can be as long as
    the longest text.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        last = min(last, len(column))
        yield first, last, raw[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below n, kept for the next call."""
    kept = powers.__dict__.get("kept")
    if kept is None or len(kept[0]) < n:
        n = max(n, PIECE_BYTES + (1 << 16))
        steps = np.full((2, n), BASE, np.uint64)
        steps[1] = np.uint64(pow(BASE, -1, 2**64))
        steps[:, 0] = 1
        kept = powers.kept = tuple(np.multiply.accumulate(steps, axis=1))
    return kept


def word_bounds(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words; none reaches over the edge of a text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = in_word[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside[:-1]
    edges = inside != before
    starts, ends = inside & edges, before & edges
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & before[cuts]]
    starts[cuts] = ends[cuts] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the lower-cased bytes of each span."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[LOWER[data]] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each lower-cased word, index of each text's first word and then the number of words)."""
    starts, ends = word_bounds(data, offsets)
    return span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's rows of ``values``; a text without words gets zeros."""
    out = np.zeros((len(first) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(first[1:] > first[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, first[full], axis=0)
    return out
