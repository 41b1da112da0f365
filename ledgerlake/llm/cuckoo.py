"""A cuckoo filter over 128-bit keys: membership with rare false positives, and deletion of single keys."""

from __future__ import annotations

import numpy as np

SLOTS = 4
_MAX_MOVES = 1000


class CuckooFilter:
    """Buckets of four 32-bit fingerprints; a key lies in one of two buckets, each found from the other.

    A key may be added only once before it is discarded, and only keys that were added may be discarded.
    """

    def __init__(self, buckets: int, table: bytes | None = None) -> None:
        if buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self.mask = buckets - 1
        flat = np.zeros(buckets * SLOTS, dtype=np.uint32) if table is None else np.frombuffer(table, dtype=np.uint32).copy()
        self.table = flat.reshape(buckets, SLOTS)

    def _places(self, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = (high.astype(np.uint64) & np.uint64(0xFFFFFFFF)).astype(np.uint32) | np.uint32(1)
        first = low.astype(np.uint64) & np.uint64(self.mask)
        return prints, first, first ^ self._jump(prints)

    def _jump(self, prints: np.ndarray) -> np.ndarray:
        return (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) & np.uint64(self.mask)

    def contains(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """For each key whether it may have been added."""
        prints, first, second = self._places(high, low)
        return ((self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])).any(axis=1)

    def add(self, high: np.ndarray, low: np.ndarray) -> None:
        """Add keys one by one, moving earlier fingerprints to their other bucket where both are full."""
        prints, first, second = self._places(high, low)
        for moving, a, b in zip(prints, first.tolist(), second.tolist()):
            place = a if (self.table[a] == 0).any() else b
            for move in range(_MAX_MOVES):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = moving
                    break
                slot = move % SLOTS
                moving, self.table[place, slot] = self.table[place, slot], moving
                place ^= int(self._jump(np.array([moving], dtype=np.uint32))[0])
            else:
                raise OverflowError("the filter is full; build it anew with more buckets")

    def discard(self, high: np.ndarray, low: np.ndarray) -> None:
        """Take out one fingerprint of each key."""
        prints, first, second = self._places(high, low)
        for gone, a, b in zip(prints, first.tolist(), second.tolist()):
            place = a if (self.table[a] == gone).any() else b
            slot = np.flatnonzero(self.table[place] == gone)
            if len(slot) == 0:
                raise KeyError("a key that was never added cannot be discarded")
            self.table[place, slot[0]] = 0
