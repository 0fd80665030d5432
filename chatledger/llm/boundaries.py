"""A compressed set of positions that finds its k-th member without a scan.

Positions are split by their high bits into containers of 65,536 places each.
A container keeps its members in the smallest of three forms: a sorted array,
a bitmap, or runs of neighbours. The containers' cumulative sizes tell which
one holds the k-th member; a select inside that container gives its place.
"""

from __future__ import annotations

import numpy as np

CONTAINER_BITS = 16
CONTAINER_SIZE = 1 << CONTAINER_BITS


class ArrayContainer:
    """Sorted members of two bytes each."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.members[k]

    def rank(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, place)


class RunContainer:
    """Starts and cumulative sizes of runs of neighbours."""

    def __init__(self, members: np.ndarray):
        first = np.flatnonzero(np.diff(members, prepend=-2) != 1)
        self.starts, self.before = members[first], np.append(first, len(members))

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, "right") - 1
        return self.starts[run] + k - self.before[run]

    def rank(self, place: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, place, "right") - 1
        inside = self.before[run] + place - self.starts[run]
        return np.where(run < 0, 0, np.minimum(inside, self.before[run + 1]))


class BitmapContainer:
    """One bit a place, with the count of members before each byte."""

    def __init__(self, members: np.ndarray):
        bits = np.zeros(CONTAINER_SIZE, bool)
        bits[members] = True
        self.bytes = np.packbits(bits)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)])

    def _counts(self, byte: np.ndarray) -> np.ndarray:
        """Members up to and with each of the eight places of the given bytes."""
        return np.cumsum(np.unpackbits(self.bytes[byte][:, None], axis=1), axis=1, dtype=np.int64)

    def select(self, k: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, k, "right") - 1
        return byte * 8 + (self._counts(byte) > (k - self.before[byte])[:, None]).argmax(axis=1)

    def rank(self, place: np.ndarray) -> np.ndarray:
        byte, bit = place >> 3, place & 7
        counts = np.concatenate([np.zeros((len(byte), 1), np.int64), self._counts(byte)], axis=1)
        return self.before[byte] + counts[np.arange(len(byte)), bit]


def container(members: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest form for sorted places below 65,536."""
    runs = int((np.diff(members, prepend=-2) != 1).sum())
    sizes = {ArrayContainer: 2 * len(members), BitmapContainer: CONTAINER_SIZE // 8, RunContainer: 4 * runs}
    return min(sizes, key=sizes.__getitem__)(members)


class BoundarySet:
    """Sorted distinct positions with ``select`` (k-th member) and ``rank`` (members before a place)."""

    def __init__(self, positions: np.ndarray):
        self.keys, first = np.unique(positions >> CONTAINER_BITS, return_index=True)
        self.before = np.append(first, len(positions))  # cumulative sizes of the containers
        low = positions & (CONTAINER_SIZE - 1)
        self.containers = [container(low[a:b]) for a, b in zip(self.before[:-1], self.before[1:])]

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, k: np.ndarray) -> np.ndarray:
        """The members with the given numbers, counted from 0."""
        at = np.searchsorted(self.before, k, "right") - 1
        found = np.zeros(len(k), np.int64)
        for i in np.unique(at):
            mine = at == i
            found[mine] = (self.keys[i] << CONTAINER_BITS) + self.containers[i].select(k[mine] - self.before[i])
        return found

    def rank(self, places: np.ndarray) -> np.ndarray:
        """How many members lie before each place."""
        key = places >> CONTAINER_BITS
        at = np.searchsorted(self.keys, key)
        found = self.before[at]
        for i in np.unique(at[at < len(self.keys)]):
            mine = (at == i) & (key == self.keys[i])
            found[mine] += self.containers[i].rank(places[mine] & (CONTAINER_SIZE - 1))
        return found
