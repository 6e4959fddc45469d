"""Words of whole texts and 64-bit hashes of word windows, computed column-wise with NumPy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are polynomial in the bytes (or words) modulo 2**64 over random odd
tables, so a window's hash comes from two prefix sums and equal windows hash alike anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_RNG = np.random.default_rng(20240611)
_BYTE = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the base ("up") or of its inverse modulo 2**64 ("down")."""
    have = _powers[kind]
    if len(have) < n:
        size = max(n, 2 * len(have), SLICE_BYTES + 1)
        factor = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 8 * SLICE_BYTES:
            _powers[kind] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[start:end] for every pair of bounds; values are uint64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(values) + 1)[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` consecutive words; windows may cross documents."""
    starts = np.arange(max(0, len(words) - size + 1))
    return range_hashes(words, starts, starts + size)


@dataclass
class Slice:
    """Consecutive rows of a batch and their texts' bytes; `bounds` has rows + 1 entries."""

    first: int
    rows: int
    data: np.ndarray
    bounds: np.ndarray

    def text(self, row: int) -> bytes:
        return self.data[self.bounds[row]:self.bounds[row + 1]].tobytes()


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # bounds[i]:bounds[i + 1] are the words of row i


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cuts a string column into runs of rows of about `limit` bytes; a null counts as empty.

    A text is never cut: one that is longer than the limit makes a slice of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Slice(row, stop - row, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        row = stop


def find_words(part: Slice, lower: bool = False, gap: np.ndarray = _SPACE) -> Words:
    """The words of every row; `lower` folds A-Z before hashing, `gap` marks the bytes between words."""
    data = LOWER[part.data] if lower else part.data
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(part.rows + 1, np.int64))
    space = gap[data]
    before = np.empty(len(data), bool)
    before[1:] = space[:-1]
    inner = part.bounds[part.bounds < len(data)]
    before[inner] = True
    after = np.empty(len(data), bool)
    after[:-1] = before[1:]
    after[-1] = True
    # `before` is true right after a space and at the start of a text, so its shift marks word ends.
    after[:-1] |= space[1:]
    word = ~space
    starts = np.flatnonzero(word & before)
    ends = np.flatnonzero(word & after) + 1
    return Words(starts, ends, range_hashes(_BYTE[data], starts, ends), np.searchsorted(starts, part.bounds))
