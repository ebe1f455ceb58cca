"""Words of many texts at once, as NumPy arrays over an Arrow column's UTF-8 bytes.

A word is a run of bytes outside a separator set (blank, tab to carriage return unless stated).
Each word gets a 64-bit hash from a prefix sum over the bytes, so no Python object is made per
word.  Texts are taken in slices of a quarter megabyte, which bounds memory; a longer text is a slice
of its own and is still taken whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_TEXTS = 1 << 12
BASE = 0x9E3779B97F4A7C15  # odd, hence invertible modulo 2**64


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table over byte values that is true within the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


BLANKS = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_LETTERS = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of ``BASE`` and of its inverse, from power 1 on."""
    return (np.cumprod(np.full(size, BASE, np.uint64)),
            np.cumprod(np.full(size, pow(BASE, -1, 1 << 64), np.uint64)))


_usual_powers = lru_cache(maxsize=1)(_powers)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """A slice of texts: ``data`` holds their bytes, text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.count = data, offsets, len(offsets) - 1

    def lowered(self) -> Texts:
        """The same texts with A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def spans(self, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all runs outside ``separators``, and per text the index of its first run."""
        size = len(self.data)
        if not size:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(self.count + 1, np.int64)
        apart = np.ones(size + 2, bool)
        apart[1:-1] = separators[self.data]
        edge = np.zeros(size + 1, bool)
        edge[self.offsets] = True
        inside = ~apart[1:-1]
        starts = np.flatnonzero(inside & (apart[:-2] | edge[:-1]))
        ends = np.flatnonzero(inside & (apart[2:] | edge[1:])) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes (``starts`` ascend); equal bytes give equal hashes in any text.

        Spans are hashed in blocks of bytes, so a very long text needs no more memory than a slice.
        """
        sizes = ends - starts
        raw = np.zeros(len(starts), np.uint64)
        first = 0
        while first < len(starts):
            begin = starts[first]
            last = int(np.searchsorted(starts, begin + SLICE_BYTES))
            at, to = starts[first:last] - begin, ends[first:last] - begin
            size = int(to.max())
            up, down = _usual_powers(2 * SLICE_BYTES) if size < 2 * SLICE_BYTES else _powers(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            sums[1:] = self.data[begin:begin + size]
            sums[1:] += np.uint64(1)
            sums[1:] *= up[:size]
            np.cumsum(sums, out=sums)
            raw[first:last] = (sums[to] - sums[at]) * down[at]
            first = last
        return mix(raw + sizes.astype(np.uint64))

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged lie in each text."""
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow string column (null: empty) in slices, each with the index of its first row."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    _, places, values = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column), first + SLICE_TEXTS)
        yield first, Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, firsts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within one text, and the index of each run's first word."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = len(hashes) - length + 1
    run = np.zeros(total, np.uint64)
    for k in range(length):
        run = run * np.uint64(BASE) + hashes[k:k + total]
    inside = np.ones(total + length, bool)
    ends = firsts[1:]
    for k in range(1, length):
        inside[np.maximum(ends - k, 0)] = False
    at = np.flatnonzero(inside[:total])
    return mix(run[at]), at


def owner(firsts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The text that each word index belongs to."""
    return np.searchsorted(firsts, at, "right") - 1
