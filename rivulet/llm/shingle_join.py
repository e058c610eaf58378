"""Near-duplicate documents by a similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold.  Shingles are ordered by document frequency, rare ones first.
Linked documents then share shingles near the front: a short prefix of each
set is enough to find them.  Rare shingles of the prefix are indexed singly.
Frequent ones would index too many documents each, so the prefix is extended
and they are indexed in pairs; hashing them into groups keeps the number of
pairs in proportion to the prefix.  Candidates are verified on whole sets.

Documents with too many shingles of their own cannot link and drop out before
anything is shuffled for them; equal sets are joined through one representative.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import exchange
from rivulet.llm.components import components
from rivulet.llm.hashing import BASE, Texts, mix, run_starts, runs
from rivulet.llm.words import cut_lineage, documents

SHINGLE = 5
PERCENT = 80
BITS = 48
# Shingles in more documents than this are indexed in pairs.
FREQUENT = 100
# Most shingles compared in one task; larger groups of candidates are compared block by block.
GROUP_SHINGLES = 1_000_000


def shingle_sets(texts: Texts, size: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    words, _, _, bounds = texts.words()
    at = run_starts(bounds, size)
    shingles = runs(words, size)[at]
    cuts = np.searchsorted(at, bounds)
    sets = []
    for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        few = bounds[i + 1] - bounds[i]
        if low < high:
            sets.append(np.unique(shingles[low:high]))
        else:
            sets.append(runs(words[bounds[i]:bounds[i + 1]], int(few)) + np.uint64(few) if few else shingles[:0])
    return sets


def signatures(shingles: np.ndarray, frequency: np.ndarray, percent: int, frequent: int) -> np.ndarray | None:
    """Index keys of a set, of which linked sets share at least one; None if nothing can link to it."""
    size = len(shingles)
    need = -(-size * percent // 100)
    prefix = size - need + 1
    if not size or np.count_nonzero(frequency == 1) >= prefix:
        return None
    order = np.lexsort((shingles, frequency))
    shingles, common = shingles[order], frequency[order] > frequent
    found = [shingles[:prefix][~common[:prefix]]]
    for level in {size.bit_length(), need.bit_length()}:
        groups = (1 << level) // 8
        if groups < 2:
            found.append(shingles[:prefix][common[:prefix]])
            continue
        front = shingles[:prefix + groups][common[:prefix + groups]]
        group = front % np.uint64(groups)
        by_group = np.argsort(group, kind="stable")
        front, group = front[by_group], group[by_group]
        for apart in range(1, len(front)):
            same = group[apart:] == group[:-apart]
            if not same.any():
                break
            found.append(mix(front[:-apart][same] * np.uint64(BASE) + front[apart:][same] + np.uint64(level)))
    return np.unique(np.concatenate(found))


def _describe(table: pa.Table, key: str, text: str, percent: int, frequent: int,
              counts: np.ndarray) -> pa.Table:
    sets = shingle_sets(Texts(table[text], lower=True))
    bounds = np.cumsum([0, *map(len, sets)])
    frequency = exchange.counts_of(np.concatenate(sets), counts, BITS)
    rows = []
    for i, shingles in enumerate(sets):
        signs = signatures(shingles, frequency[bounds[i]:bounds[i + 1]], percent, frequent)
        if signs is None:
            rows.append((len(shingles), None, None, None))
        else:
            body = shingles.tobytes()
            rows.append((len(shingles), hashlib.blake2b(body, digest_size=16).digest(), body, signs.view(np.int64)))
    sizes, prints, bodies, signs = zip(*rows, strict=True)
    return pa.table({key: table[key], "n_shingles": pa.array(sizes, pa.int64()),
                     "print": pa.array(prints, pa.binary()), "shingles": pa.array(bodies, pa.binary()),
                     "signs": pa.array(signs, pa.list_(pa.int64()))})


def _linked(table: pa.Table, key: str, percent: int) -> pa.Table:
    """A spanning set of links among the documents of one group of candidates.

    Starting from any document, those that link to a reached one are reached,
    too.  Each step compares one set with all sets not reached yet.
    """
    keys = table[key].combine_chunks()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    each = np.split(number, np.cumsum(sizes)[:-1])
    marked = np.zeros(int(number.max()) + 1, bool)
    left, pairs, waiting = np.arange(len(sets)), [], []
    body, starts = number, np.cumsum(sizes) - sizes
    fresh = True
    while len(left):
        if not waiting:
            waiting.append(int(left[0]))
            left, fresh = left[1:], False
            continue
        if not fresh:
            body = np.concatenate([each[i] for i in left])
            starts = np.cumsum(sizes[left]) - sizes[left]
            fresh = True
        doc = waiting.pop()
        marked[each[doc]] = True
        shared = np.add.reduceat(marked[body], starts, dtype=np.int64)
        marked[each[doc]] = False
        near = 100 * shared >= percent * (sizes[doc] + sizes[left] - shared)
        if near.any():
            reached = left[near].tolist()
            pairs += [(doc, i) for i in reached]
            waiting += reached
            left, fresh = left[~near], False
    a, b = zip(*pairs, strict=True) if pairs else ((), ())
    return pa.table({"a": keys.take(pa.array(a, pa.int64())), "b": keys.take(pa.array(b, pa.int64()))})


def _links(sets: DataFrame, key: str, percent: int) -> DataFrame:
    """Links (a, b) that join all representatives that are linked directly or through others."""
    signs = sets.select(key, F.explode("signs").alias("sign"))
    least = signs.groupBy("sign").agg(F.min(key).alias("least"), F.count("*").alias("_n")).filter("_n > 1")
    candidates = components(signs.join(least, "sign").select(key, "least"))
    named = candidates.unionAll(candidates.select("b", "b").distinct()).toDF("_doc", "_group")
    grouped = sets.join(named, F.col(key) == F.col("_doc")).select("_group", key, "n_shingles", "shingles")
    blocks = grouped.groupBy("_group").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64(key), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    kind = dict(sets.dtypes)[key]
    return (grouped.join(blocks, "_group").withColumn("_own", own).withColumn("_other", other)
            .select("_group", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"),
                    key, "shingles")
            .groupBy("_group", "_i", "_j")
            .applyInArrow(lambda table: _linked(table, key, percent), f"a {kind}, b {kind}"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT,
                    frequent: int = FREQUENT) -> DataFrame:
    """One row per document: key, ``n_shingles`` and ``component_id``.

    Documents link when ``100 * shared >= percent * union`` over their distinct
    five-word shingles, A-Z lower-cased.  ``component_id`` is the smallest key
    reachable through links.  Null, empty and blank texts have no shingles and
    link to nothing; rows of equal key count as one document.
    Shingles in more than ``frequent`` documents are indexed in pairs.
    """
    chunks, n = exchange.chunked(df, key, text)

    def send(chunk: int, table: pa.Table) -> pa.Table:
        sets = shingle_sets(Texts(table[text], lower=True))
        return exchange.packed_table(list(exchange.pack(np.concatenate(sets), chunk, n, BITS)))

    kind = dict(df.dtypes)[key]
    described = cut_lineage(exchange.with_counts(
        chunks, exchange.count_keys(exchange.per_chunk(chunks, send, exchange.PACKED)),
        lambda chunk, table, counts, note: _describe(table, key, text, percent, frequent, counts),
        f"`{key}` {kind}, n_shingles long, print binary, shingles binary, signs array<long>"))
    open_ = described.filter("print is not null")
    first = open_.groupBy("print").agg(F.min(key).alias("_first"))
    copies = open_.select(key, "print").join(first, "print").select(F.col(key).alias("a"), F.col("_first").alias("b"))
    sets = (open_.join(first.select("_first").distinct(), F.col(key) == F.col("_first"), "left_semi")
            .select(key, "n_shingles", "shingles", "signs"))
    found = components(_links(sets, key, percent).unionAll(copies))
    return (described.select(key, "n_shingles").join(found, F.col(key) == F.col("a"), "left")
            .select(key, "n_shingles", F.coalesce("b", key).alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a similarity of 0.8 or more."""
    return near_duplicates(documents(spark, data_dir, "doc_id", "text"))
