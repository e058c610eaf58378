"""Removal of repeated word passages by De Bruijn graph compaction.

Every run of ``k`` words is an edge of the corpus's De Bruijn graph.  Edges
that occur once are dropped.  Along a document, neighbouring edges that occur
equally often form a path without branches, which is kept as one row: its
hash, its place and its length.  Joining equal paths finds the first place of
each.  A path is confirmed when it occurs as often as its edges; the others
are taken apart and joined edge by edge, so the result does not depend on how
documents were cut into paths.  A loop that a text walks many times is one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import exchange
from rivulet.llm.hashing import BASE, Texts, mix, run_starts, runs
from rivulet.llm.words import documents

WINDOW = 20
BITS = 48


def _edges(table: pa.Table, text: str, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every edge, its word position in the chunk, and the word bounds of the texts."""
    words, _, _, bounds = Texts(table[text]).words()
    at = run_starts(bounds, k)
    return runs(words, k)[at], at, bounds


def _paths(table: pa.Table, key: str, text: str, k: int, counts: np.ndarray) -> pa.Table:
    """Maximal runs of repeated edges of equal count; a path ends where it would return to its start."""
    edge, at, bounds = _edges(table, text, k)
    times = exchange.counts_of(edge, counts, BITS)
    edge, at, times = edge[times > 1], at[times > 1], times[times > 1]
    text_of = np.searchsorted(bounds, at, "right") - 1
    fresh = np.ones(len(edge), bool)
    fresh[1:] = (np.diff(at) != 1) | (text_of[1:] != text_of[:-1]) | (times[1:] != times[:-1])
    fresh |= edge == edge[np.flatnonzero(fresh)][np.cumsum(fresh) - 1]
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(edge)))
    rank = (np.arange(len(edge)) - np.repeat(first, size)).astype(np.uint64)
    path = np.add.reduceat(mix(edge + rank * np.uint64(BASE)), first) if len(edge) else edge
    if len(edge):
        again = np.append(False, (path[1:] == path[:-1]) & (size[1:] == size[:-1]) & (text_of[first[1:]] == text_of[first[:-1]])
                          & (at[first[1:]] == at[first[:-1]] + size[:-1]))
        laps = np.diff(np.append(np.flatnonzero(~again), len(again)))
        first, size, path = first[~again], size[~again], path[~again]
    else:
        laps = size
    inside = np.arange(size.sum()) + np.repeat(first - (np.cumsum(size) - size), size)
    edges = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()),
                                     pa.array(edge[inside].view(np.int64)))
    rows = table.select(["_chunk", key, "_text"]).take(pa.array(text_of[first]))
    for name, column in (("start", at[first] - bounds[text_of[first]]), ("size", size), ("step", size),
                         ("laps", laps), ("path", path.view(np.int64)), ("times", times[first].astype(np.int64))):
        rows = rows.append_column(name, pa.array(column, pa.int64()))
    return rows.append_column("edges", edges)


def later_repeats(chunks: DataFrame, n_chunks: int, key: str, text: str, k: int = WINDOW) -> DataFrame:
    """Places (``_chunk``, key, ``_text``, ``start``, ``size``, ``step``, ``laps``) of edges that occur earlier, too.

    ``size`` neighbouring edges start at word ``start`` and, for each further
    lap of a loop, ``step`` words later.
    """
    def send(chunk: int, table: pa.Table) -> pa.Table:
        return exchange.packed_table(list(exchange.pack(_edges(table, text, k)[0], chunk, n_chunks, BITS)))

    def find(chunk: int, table: pa.Table, counts: np.ndarray, note: np.ndarray | None) -> pa.Table:
        return _paths(table, key, text, k, counts)

    kind = dict(chunks.dtypes)[key]
    counted = exchange.count_keys(exchange.per_chunk(chunks, send, exchange.PACKED))
    paths = exchange.with_counts(
        chunks, counted, find, f"_chunk long, `{key}` {kind}, _text long, start long, size long, step long, "
        "laps long, path long, times long, edges array<long>")
    place = F.struct(key, "_text", "start")

    def judged(rows: DataFrame, name: str) -> DataFrame:
        found = rows.groupBy(name).agg(F.sum("laps").alias("_n"), F.min(place).alias("_first"))
        return rows.join(found, name)

    def later(rows: DataFrame) -> DataFrame:
        """All laps, but for the first lap at the first place."""
        first = place.eqNullSafe(F.col("_first")).cast("long")
        return (rows.withColumn("_skip", first)
                .select("_chunk", key, "_text", (F.col("start") + F.col("_skip") * F.col("step")).alias("start"),
                        "size", "step", (F.col("laps") - F.col("_skip")).alias("laps"))
                .filter("laps > 0"))

    known = judged(paths, "path")
    apart = (known.filter("_n != times")
             .select("_chunk", key, "_text", "start", "step", "laps", F.posexplode("edges").alias("_i", "edge"))
             .withColumn("start", F.col("start") + F.col("_i")).withColumn("size", F.lit(1).cast("long")).drop("_i"))
    return later(known.filter("_n = times")).unionAll(later(judged(apart, "edge")))


def strip_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", k: int = WINDOW) -> DataFrame:
    """Texts without the words of ``k``-word windows that start earlier in the corpus, too.

    Earlier means in a text of smaller key, or before it in the same text.
    Returns the key, ``n_words``, ``n_removed`` and ``kept``, the remaining
    words joined by blanks.  Null and empty texts have no words; texts shorter
    than a window stay whole.  Equal rows count as one text.
    """
    chunks, n = exchange.chunked(df.withColumn("_text", F.xxhash64(text)), key, text, "_text")

    def strip(table: pa.Table, spans: pa.Table) -> pa.Table:
        places: dict = {}
        columns = (spans[c].to_pylist() for c in (key, "_text", "start", "size", "step", "laps"))
        for doc, name, start, size, step, laps in zip(*columns, strict=True):
            found = places.setdefault((doc, name), [])
            if step < size + k:
                found.append((start, start + step * (laps - 1) + size + k - 1))
            else:
                found += [(at, at + size + k - 1) for at in range(start, start + step * laps, step)]
        total, removed, kept = [], [], []
        for doc, name, body in zip(table[key].to_pylist(), table["_text"].to_pylist(), table[text], strict=True):
            words = (body.as_py() or "").encode().split()
            left, upto = [], 0
            for start, end in sorted(places.get((doc, name), ())):
                left += words[upto:start]
                upto = max(upto, end)
            left += words[upto:]
            total.append(len(words))
            removed.append(len(words) - len(left))
            kept.append(b" ".join(left).decode())
        return pa.table({key: table[key], "n_words": pa.array(total, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())})

    kind = dict(df.dtypes)[key]
    return chunks.groupBy("_chunk").cogroup(later_repeats(chunks, n, key, text, k).groupBy("_chunk")).applyInArrow(
        strip, f"`{key}` {kind}, n_words long, n_removed long, kept string")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as later copies of a 20-word passage, and a digest of the rest."""
    stripped = strip_repeats(documents(spark, data_dir, "doc_id", "text"))
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
