"""Vectorised word and n-gram hashing of Arrow text columns.

Words are runs of characters other than ASCII white space.  A whole batch of texts is hashed
with a handful of numpy passes over its bytes, without creating a Python string per word: a
prefix sum of per-byte random values times powers of an odd number gives every word's
polynomial hash as a difference of two prefix sums.  All hashes are 64-bit and depend only on
the word, never on the batch, so they can be compared across tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, which bounds the working memory of a
# task; one longer text is a slice of its own.
SLICE_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE = np.random.default_rng(7).integers(0, 1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, SLICE_BYTES + (1 << 16))
        inverse = pow(_BASE, -1, 1 << 64)
        for name, factor in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold at most ``max_bytes`` each (at least one row)."""
    offsets = _offsets(texts)
    row, n = 0, len(texts)
    while row < n:
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), n)
        yield row, stop
        row = stop


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


class Words:
    """Words of a slice of texts: ``hashes``, the byte ranges ``starts``/``ends`` in ``data``, and
    ``docs`` (``docs[i]:docs[i+1]`` are the words of text i)."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        offsets = _offsets(texts)
        first, last = int(offsets[0]), int(offsets[-1])
        self.data = (np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
                     if last > first else np.zeros(0, np.uint8))
        bounds = offsets - first
        n = last - first
        data = _LOWER[self.data] if lower else self.data
        inside = ~_SPACE[data]
        edge = np.zeros(n + 1, dtype=bool)
        edge[bounds] = True
        begins, finishes = inside.copy(), inside.copy()
        if n:
            begins[1:] &= ~inside[:-1] | edge[1:n]
            finishes[:-1] &= ~inside[1:] | edge[1:n]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(finishes) + 1
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * up[:n], out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * down[self.starts])
        self.docs = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.docs)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words of one text, and their text bounds.

    The second array delimits texts as ``Words.docs`` does; texts shorter than ``size`` words
    have no window.
    """
    total = max(len(words.hashes) - size + 1, 0)
    up, down = _power_tables(len(words.hashes) + 1)
    sums = np.zeros(len(words.hashes) + 1, dtype=np.uint64)
    np.cumsum(words.hashes * up[:len(words.hashes)], out=sums[1:])
    mixed = (sums[size:size + total] - sums[:total]) * down[:total]
    counts = np.maximum(words.counts - size + 1, 0)
    keep = np.ones(total, dtype=bool)
    for back in range(1, size):  # windows that would run past the end of their text
        late = words.docs[1:] - back
        late = late[(late >= words.docs[:-1]) & (late < total)]
        keep[late] = False
    return mix(mixed[keep]), np.concatenate(([0], np.cumsum(counts)))


def text_column(column: pa.Array) -> pa.Array:
    """The column as a string array in which NULL reads as the empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.fill_null("") if column.null_count else column
