"""Removal of long repeated byte strings by distributed prefix doubling.

A position's rank stands for the bytes that follow it: equal ranks, equal
bytes.  Each round ranks the open positions by the pair of their own rank and
the one at the old length further on, which is a rank of twice the length.  The
ranks are sorted across the cluster, each task its range of them; those that
are unique cannot start a repeated string and are done.  The rounds end at the
wanted length, where equal ranks are repeats.

Before the last round not every position needs a rank.  A window is judged by
the smallest rank inside it: equal windows hold equal ones, and neighbouring
windows mostly share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import exchange
from rivulet.llm.hashing import BASE, BYTE_VALUES, Texts, mix
from rivulet.llm.words import documents

LENGTH = 400
SAMPLE_BITS = 48
RANK_BITS = 62
# Bits for a place beside a rank when the smallest one is sought: texts of a chunk are read 1 MB at a time.
PLACE_BITS = 24


def _ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The rank of the ``size`` bytes from every position on, by pairing ranks at growing offsets."""
    if size < 8:
        rank, covered = BYTE_VALUES[data], 1
    else:
        rank, covered = np.empty(max(0, len(data) - 7), np.uint64), 8
        for first in range(min(8, len(rank))):
            rank[first::8] = np.frombuffer(data, "<u8", len(rank[first::8]), first)
    while covered < size:
        step = min(covered, size - covered)
        rank = rank[:-step] * np.uint64(BASE) + rank[step:]
        rank ^= rank >> np.uint64(32)
        covered += step
    return mix(rank)


def _least_in(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbours."""
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


class Rounds:
    """Texts of a chunk with their open positions, from round to round.

    ``open`` marks, of all positions with three quarters of the length ahead
    of them in their text, those that can still start a repeated string.
    """

    def __init__(self, texts: Texts, length: int, note: np.ndarray | None = None):
        self.texts, self.length, self.reach = texts, length, length * 3 // 4
        self.slabs = []
        for first, last in texts.slabs():
            low, high = int(texts.bounds[first]), int(texts.bounds[last])
            ends = texts.bounds[first + 1:last + 1] - low
            room = np.repeat(ends, np.diff(texts.bounds[first:last + 1])) - np.arange(high - low)
            at = np.flatnonzero(room >= self.reach)
            if len(at):
                self.slabs.append((texts.bytes[low:high], low, at, room[at] >= length))
        size = sum(len(at) for _, _, at, _ in self.slabs)
        self.open = np.ones(size, bool) if note is None else np.unpackbits(note.astype(np.uint8), count=size).astype(bool)

    def note(self) -> np.ndarray:
        return np.packbits(self.open)

    def _parts(self) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
        done = 0
        for data, low, at, whole in self.slabs:
            mine = self.open[done:done + len(at)]
            done += len(at)
            yield data, low, at[mine], whole[mine]

    def sampled(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ranks of ``size`` bytes that judge the open positions, where they are, and which one judges each."""
        ranks, places, judge, seen = [], [], [], 0
        for data, low, at, _ in self._parts():
            rank = _ranks(data, size)
            bits = np.uint64((1 << max(PLACE_BITS, len(data).bit_length())) - 1)
            least = _least_in((rank & ~bits) | np.arange(len(rank), dtype=np.uint64), self.reach - size + 1)
            # These places never go back from one position to the next.
            place = (least[at] & bits).astype(np.int64)
            fresh = np.diff(place, prepend=-1) > 0
            ranks.append(rank[place[fresh]])
            places.append(place[fresh] + low)
            judge.append(np.cumsum(fresh) - 1 + seen)
            seen += len(places[-1])
        return _joined(ranks), _joined(places, np.int64), _joined(judge, np.int64)

    def full(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the whole length at the open positions that have so much ahead, and where they are."""
        found = [(_ranks(data, self.length)[at[whole]], at[whole] + low) for data, low, at, whole in self._parts() if whole.any()]
        return _joined([r for r, _ in found]), _joined([p for _, p in found], np.int64)

    def close(self, size: int, counts: np.ndarray) -> None:
        """Ends the positions whose judging rank turned out to be unique."""
        ranks, _, judge = self.sampled(size)
        if len(ranks):
            self.open[self.open] = (exchange.counts_of(ranks, counts, SAMPLE_BITS) > 1)[judge]


def _joined(parts: list[np.ndarray], kind: type = np.uint64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def strip_repeated_bytes(df: DataFrame, key: str = "doc_id", text: str = "text",
                         length: int = LENGTH) -> DataFrame:
    """Texts without every byte of a ``length``-byte string that starts elsewhere, too.

    All copies go, the first included; ``length`` is at least 8.  Returns the key,
    ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs), ``kept``, the
    remaining bytes, which may cut a character, and ``n_shared``: bytes in
    strings of half the length that were found elsewhere, too.  These stay in
    the text; a passage of three quarters of the length is always noticed.
    Null texts are empty; texts shorter than ``length`` stay whole.  A text must
    fit into a task's memory some twenty times.
    """
    chunks, n = exchange.chunked(df, key, text)
    sizes = [length // 4, length // 2]

    def rounds(table: pa.Table, note: np.ndarray | None = None) -> Rounds:
        # A shuffle may deliver the rows in another order each time.
        return Rounds(Texts(table.sort_by([(key, "ascending"), (text, "ascending")])[text]), length, note)

    def begin(chunk: int, table: pa.Table) -> pa.Table:
        return exchange.packed_table(list(exchange.pack(rounds(table).sampled(sizes[0])[0], chunk, n, SAMPLE_BITS)))

    def double(size: int, next_size: int):
        """The round that follows the one with ranks of ``size`` bytes."""
        def send(chunk: int, table: pa.Table, counts: np.ndarray, note: np.ndarray | None) -> pa.Table:
            now = rounds(table, note)
            now.close(size, counts)
            ranks, bits = (now.full()[0], RANK_BITS) if next_size == length else (now.sampled(next_size)[0], SAMPLE_BITS)
            return exchange.packed_table([*exchange.pack(ranks, chunk, n, bits), exchange.note(chunk, now.note())])
        return send

    def strip(chunk: int, table: pa.Table, counts: np.ndarray, note: np.ndarray | None) -> pa.Table:
        now = rounds(table, note)
        ranks, places = now.full()
        repeated = places[exchange.counts_of(ranks, counts, RANK_BITS) > 1] if len(ranks) else places
        table = table.sort_by([(key, "ascending"), (text, "ascending")])
        return _report(table, key, now.texts, _covered(repeated, length, now.texts),
                       _covered(now.sampled(sizes[-1])[1], sizes[-1], now.texts))

    kind = dict(df.dtypes)[key]
    ranked = exchange.count_keys(exchange.per_chunk(chunks, begin, exchange.PACKED))
    for size, next_size in pairwise([*sizes, length]):
        ranked = exchange.count_keys(exchange.with_counts(chunks, ranked, double(size, next_size), exchange.PACKED))
    return exchange.with_counts(chunks, ranked, strip, f"`{key}` {kind}, n_bytes long, n_removed long, "
                                "n_spans long, kept binary, n_shared long")


def _covered(places: np.ndarray, size: int, texts: Texts) -> np.ndarray:
    """Which bytes lie in a string of ``size`` bytes from one of the distinct ``places`` on."""
    edge = np.zeros(len(texts.bytes) + 1, np.int32)
    edge[places] += 1
    edge[places + size] -= 1
    return np.cumsum(edge[:-1]) > 0


def _report(table: pa.Table, key: str, texts: Texts, gone: np.ndarray, shared: np.ndarray) -> pa.Table:
    before = np.append(0, np.cumsum(gone))
    opens = gone.copy()
    opens[1:] &= ~gone[:-1]
    cuts = texts.bounds[:-1][texts.bounds[:-1] < len(gone)]
    opens[cuts] = gone[cuts]
    spans = np.append(0, np.cumsum(opens))
    removed = np.diff(before[texts.bounds])
    left = texts.bytes[~gone]
    ends = texts.bounds - before[texts.bounds]
    kept = [left[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return pa.table({key: table[key], "n_bytes": pa.array(np.diff(texts.bounds)), "n_removed": pa.array(removed),
                     "n_spans": pa.array(np.diff(spans[texts.bounds])), "kept": pa.array(kept, pa.binary()),
                     "n_shared": pa.array(np.diff(np.append(0, np.cumsum(shared))[texts.bounds]))})


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as part of a repeated 400-byte string, and a digest of the rest."""
    stripped = strip_repeated_bytes(documents(spark, data_dir, "doc_id", "text"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), "n_shared")
