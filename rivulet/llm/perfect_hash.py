"""Minimal perfect hashing: n known keys to the places 0 to n - 1."""

from __future__ import annotations

import numpy as np

from rivulet.llm.hashing import mix


class PerfectHash:
    """Gives every key of a fixed set a place of its own, and any other number none.

    Keys are hashed into a table twice their number; those that are alone at
    their spot stay there, the others go on to a smaller table.  A key's place
    is the number of taken spots before its own.  Other numbers can land on a
    taken spot, too, so the key kept for each place is compared.
    """

    def __init__(self, keys: np.ndarray):
        left = np.unique(keys.astype(np.uint64))
        self.taken: list[np.ndarray] = []
        placed = [left[:0]]
        while len(left):
            spot = self._spots(left, len(self.taken), 2 * len(left))
            alone = np.bincount(spot, minlength=2 * len(left))[spot] == 1
            before = np.zeros(2 * len(left) + 1, np.int32)
            before[spot[alone] + 1] = 1
            self.taken.append(np.cumsum(before, dtype=np.int32))
            placed.append(left[alone][np.argsort(spot[alone])])
            left = left[~alone]
        self.keys = np.concatenate(placed)

    def __len__(self) -> int:
        return len(self.keys)

    @staticmethod
    def _spots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)) % np.uint64(size)).astype(np.int64)

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of every key, -1 for numbers that are no keys."""
        found, open_, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, before in enumerate(self.taken):
            spot = self._spots(keys[open_], level, len(before) - 1)
            hit = before[spot + 1] > before[spot]
            found[open_[hit]] = start + before[spot[hit]]
            open_, start = open_[~hit], start + int(before[-1])
            if not len(open_):
                break
        known = found >= 0
        found[known] = np.where(self.keys[found[known]] == keys[known], found[known], -1)
        return found
