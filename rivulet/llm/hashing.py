"""Vectorised 64-bit hashes of words, word runs and byte runs over many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_RNG = np.random.Generator(np.random.PCG64(20))
BYTE_VALUES = _RNG.integers(0, 2 ** 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word; changes ``h`` in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def word_bytes(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words."""
    return ~_SPACE[data]


class Texts:
    """The UTF-8 bytes of a column of texts, end to end; nulls are empty."""

    def __init__(self, column: pa.ChunkedArray | pa.Array, lower: bool = False):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks)
        column = pc.fill_null(column.cast(pa.large_string()), "")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
            if len(column) else np.zeros(1, np.int64)
        body = column.buffers()[2] if len(column) else None
        self.bytes = np.frombuffer(body, np.uint8)[bounds[0]:bounds[-1]] if body else np.zeros(0, np.uint8)
        self.bounds = bounds - bounds[0]
        if lower:
            self.bytes = _LOWER[self.bytes]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def slabs(self, size: int = 1 << 20):
        """Ranges of texts of about ``size`` bytes together, to bound memory."""
        first = 0
        while first < len(self):
            last = max(first + 1, int(np.searchsorted(self.bounds, self.bounds[first] + size, "right")) - 1)
            yield first, last
            first = last

    def part(self, first: int, last: int) -> "Texts":
        """Some neighbouring texts."""
        found = Texts(pa.array([], pa.string()))
        found.bytes = self.bytes[self.bounds[first]:self.bounds[last]]
        found.bounds = self.bounds[first:last + 1] - self.bounds[first]
        return found

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Word hashes, their start and end bytes, and the bounds of each text's words."""
        hashes, starts, ends = [], [], []
        for first, last in self.slabs():
            low, high = self.bounds[first], self.bounds[last]
            data = self.bytes[low:high]
            if not len(data):
                continue
            word = word_bytes(data)
            opens = word.copy()
            opens[1:] &= ~word[:-1]
            cuts = self.bounds[first:last] - low
            cuts = cuts[cuts < len(data)]
            opens[cuts] = word[cuts]
            closes = word.copy()
            closes[:-1] &= ~word[1:] | opens[1:]
            s, e = np.flatnonzero(opens), np.flatnonzero(closes) + 1
            # Every letter counts with a number of its own for each place in the word.
            begin = np.append(0, s)
            place = np.arange(len(data)) - np.repeat(begin, np.diff(np.append(begin, len(data))))
            total = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(mix(BYTE_VALUES[data] + place.astype(np.uint64) * np.uint64(BASE)), out=total[1:])
            hashes.append(mix(total[e] - total[s]))
            starts.append(s + low)
            ends.append(e + low)
        if not hashes:
            nothing = np.zeros(0, np.int64)
            return np.zeros(0, np.uint64), nothing, nothing, np.zeros(len(self) + 1, np.int64)
        at = np.concatenate(starts)
        return (np.concatenate(hashes), at, np.concatenate(ends), np.searchsorted(at, self.bounds))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` elements from each position on that has so many."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    now, covered = hashes, 1
    while covered < size:
        shift = min(covered, size - covered)
        now = mix(now[:-shift] * np.uint64(BASE) + now[shift:])
        covered += shift
    return now


def run_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` elements lie within one text."""
    inside = np.ones(int(bounds[-1]), bool)
    for back in range(1, size):
        ends = bounds[1:] - back
        inside[ends[ends >= bounds[:-1]]] = False
    return np.flatnonzero(inside)
