"""A wavelet matrix: how often classes occur before any place of a long sequence."""

from __future__ import annotations

from collections.abc import Collection

import numpy as np


class WaveletMatrix:
    """Ranks over a sequence of small numbers.

    Each level holds one bit of every number, highest bit first; numbers with
    a 0 move to the front of the next level, those with a 1 behind them, both
    in their old order.  A number's occurrences before a place are found by
    following its bits through the levels.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.size, self.bits = len(values), bits
        self.ones: list[np.ndarray] = []
        for level in range(bits - 1, -1, -1):
            bit = (values >> level & 1).astype(bool)
            ones = np.zeros(self.size + 1, np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append(ones)
            values = np.concatenate([values[~bit], values[bit]])

    def rank(self, value: int, places: np.ndarray) -> np.ndarray:
        """Occurrences of ``value`` before each place."""
        low = 0
        for level, ones in zip(range(self.bits - 1, -1, -1), self.ones, strict=True):
            if value >> level & 1:
                zeros = self.size - int(ones[-1])
                low, places = zeros + int(ones[low]), zeros + ones[places]
            else:
                low, places = low - int(ones[low]), places - ones[places]
        return places - low

    def count(self, values: Collection[int], places: np.ndarray) -> np.ndarray:
        """Occurrences of any of ``values`` before each place."""
        return sum((self.rank(v, places) for v in values), np.zeros(len(places), np.int64))

    def find(self, values: Collection[int], wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest places from ``low`` on before which ``values`` occur ``wanted`` times, or ``high``.

        All places are found together, by bisection on the ranks.
        """
        low, high = low.astype(np.int64), high.astype(np.int64)
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            enough = self.count(values, middle) >= wanted[open_]
            high[open_[enough]] = middle[enough]
            low[open_[~enough]] = middle[~enough] + 1
        return low
