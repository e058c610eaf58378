"""Counts of hashed keys over a whole corpus, returned to where the keys are.

Texts are dealt into chunks of a few megabytes.  Each chunk sends its sorted
distinct keys, packed, to buckets that split the key range; each bucket adds
up the counts and sends them back.  A key's occurrences in one chunk travel as
one number, so a key that fills a third of the corpus weighs no more than one
entry per chunk, and a key costs a few bytes instead of a row.  The keys are
not sent back: a chunk derives them again from its texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

CHUNK_BYTES = 3_000_000
_CODEC = "zstd"
PACKED = "_bucket long, _chunk long, _keys binary, _counts binary"


def chunked(df: DataFrame, key: str, text: str, *others: str,
            chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``df`` with a column ``_chunk``, and the number of chunks."""
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(1, -(-size // chunk_bytes))
    return df.select(F.pmod(F.xxhash64(key), F.lit(chunks)).alias("_chunk"), key, text, *others), chunks


def squeeze(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight side by side, compressed; the first byte gives the width."""
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(numbers) or int(numbers.max()) < 1 << (8 * w))
    planes = np.ascontiguousarray(numbers.astype(f"<u{width}")).view(np.uint8).reshape(-1, width).T
    body = planes.tobytes()
    return bytes([width]) + len(body).to_bytes(8, "little") + pa.compress(body, _CODEC, asbytes=True)


def expand(packed: bytes) -> np.ndarray:
    width, size = packed[0], int.from_bytes(packed[1:9], "little")
    if not size:
        return np.zeros(0, np.uint64)
    body = np.frombuffer(pa.decompress(packed[9:], size, _CODEC, asbytes=True), np.uint8)
    return np.ascontiguousarray(body.reshape(width, -1).T).view(f"<u{width}").ravel().astype(np.uint64)


def pack(keys: np.ndarray, chunk: int, buckets: int, bits: int) -> Iterator[tuple]:
    """Rows of ``PACKED`` for the leading ``bits`` bits of all keys of one chunk."""
    distinct, counts = np.unique(keys >> np.uint64(64 - bits), return_counts=True)
    edges = np.array([(b << bits) // buckets for b in range(buckets)], np.uint64)
    cuts = [*np.searchsorted(distinct, edges).tolist(), len(distinct)]
    for b in range(buckets):
        low, high = cuts[b], cuts[b + 1]
        if low < high:
            part = distinct[low:high]
            yield b, chunk, squeeze(np.diff(part, prepend=part[:1] * 0)), squeeze(counts[low:high] - 1)


def packed_table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    return pa.table({"_bucket": pa.array(columns[0], pa.int64()), "_chunk": pa.array(columns[1], pa.int64()),
                     "_keys": pa.array(columns[2], pa.binary()), "_counts": pa.array(columns[3], pa.binary())})


def _add_up(table: pa.Table) -> pa.Table:
    """Replaces each chunk's counts by those over all chunks; notes pass unchanged."""
    buckets, chunks = table["_bucket"].to_pylist(), table["_chunk"].to_pylist()
    if buckets[0] < 0:
        return table
    keys = [np.cumsum(expand(k.as_py()), dtype=np.uint64) for k in table["_keys"]]
    counts = np.concatenate([expand(c.as_py()) for c in table["_counts"]]) + np.uint64(1)
    _, place = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(place, counts)[place].astype(np.uint64)
    ends = np.cumsum([len(k) for k in keys])
    return packed_table([(b, c, b"", squeeze(part)) for b, c, part
                         in zip(buckets, chunks, np.split(total, ends[:-1]), strict=True)])


def note(chunk: int, numbers: np.ndarray) -> tuple:
    """A row that travels with the keys and comes back to its own chunk as it is."""
    return -1 - chunk, chunk, b"", squeeze(numbers)


def count_keys(packed: DataFrame) -> DataFrame:
    """Adds up the counts of rows made by ``pack``."""
    ship_package(packed.sparkSession)
    return packed.groupBy("_bucket").applyInArrow(_add_up, PACKED)


def per_chunk(chunks: DataFrame, make: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
    ship_package(chunks.sparkSession)
    return chunks.groupBy("_chunk").applyInArrow(
        lambda table: make(table["_chunk"][0].as_py(), table), schema)


def with_counts(chunks: DataFrame, counted: DataFrame,
                make: Callable[[int, pa.Table, np.ndarray, np.ndarray | None], pa.Table],
                schema: str) -> DataFrame:
    """``make(chunk, texts, counts, note)`` for every chunk.

    ``counts`` belong to the chunk's distinct shortened keys in ascending order.
    """
    def joined(texts: pa.Table, back: pa.Table) -> pa.Table:
        rows = sorted(zip(back["_bucket"].to_pylist(), back["_counts"].to_pylist(), strict=True))
        found = [expand(c) for b, c in rows if b >= 0]
        notes = [expand(c) for b, c in rows if b < 0]
        return make(texts["_chunk"][0].as_py(), texts,
                    np.concatenate(found) if found else np.zeros(0, np.uint64), notes[0] if notes else None)

    return chunks.groupBy("_chunk").cogroup(counted.groupBy("_chunk")).applyInArrow(joined, schema)


def counts_of(keys: np.ndarray, counts: np.ndarray, bits: int) -> np.ndarray:
    """The corpus-wide count of every key of a chunk."""
    _, place = np.unique(keys >> np.uint64(64 - bits), return_inverse=True)
    return counts[place]
