"""Vectorised word and hash helpers over Arrow text columns.

Texts of a batch are seen as one UTF-8 byte buffer with document offsets, so
NumPy finds words and hashes in whole-buffer steps. Words are maximal runs of
characters other than space and the control characters 9 to 13; these are
single bytes in UTF-8, so words can be found on bytes.

Hashes are 64-bit polynomial sums over randomly mapped bytes. They serve as
names of strings: equal strings always get equal names, and two different
strings share one with a chance of about 1 in 2**60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled in one NumPy step; a longer document is handled alone.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(2024)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return factors.cumprod(dtype=np.uint64)


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = _powers(_BASE, 1)
    down = _powers(_UNBASE, 1)

    @classmethod
    def need(cls, n: int) -> None:
        if len(cls.up) <= n:
            cls.up = _powers(_BASE, n + 1024)
            cls.down = _powers(_UNBASE, n + 1024)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def runs(at: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of neighbours among the sorted positions ``at`` that lie in one row."""
    if not len(at):
        return at, at
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (row[at[1:]] != row[at[:-1]])]))
    return at[new], at[np.append(new[1:], len(at)) - 1]


class Polynomial:
    """Hashes of any ranges of a sequence after one linear pass."""

    def __init__(self, values: np.ndarray):
        _Powers.need(len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _Powers.up[: len(values)], out=self.sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of values[start:end] for each pair; independent of where it stands."""
        return mix((self.sums[end] - self.sums[start]) * _Powers.down[start])


def byte_hashes(data: np.ndarray) -> Polynomial:
    """Range hashes over raw bytes."""
    return Polynomial(_BYTE_VALUES[data])


class Texts:
    """Some documents of a batch: bytes, offsets and where they stand in the batch."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.count = len(offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each word in bytes, and the first word of each document.

        The third array has one entry more than there are documents.
        """
        inside = np.zeros(len(self.data) + 2, bool)
        inside[1:-1] = ~_SEPARATOR[self.data]
        starts = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        starts[edges] = inside[1:-1][edges]
        ends[edges - 1] = inside[1:-1][edges - 1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into consecutive slices of about ``limit`` bytes; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i)
        i = j


def word_names(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Name of each word, and the first word of each document."""
    starts, ends, first = texts.words()
    return byte_hashes(texts.data).ranges(starts, ends), first
