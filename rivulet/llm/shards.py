"""Sharding by a weighted hash tree of regions, racks and shards.

A row descends the tree: at each level every child draws an exponential
variate from the row's key, divided by the child's weight, and the smallest
draw wins.  A child is thus chosen in proportion to its weight, and raising
one weight moves rows only into that child's subtree.  A new shard therefore
goes into a region of its own: it takes rows only into itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.running import bucket_count, total_before
from rivulet.llm.words import cut_lineage, documents


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def layout(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards, numbered from 0, filled into racks and regions in order."""
    return [Shard(i // (racks_per_region * shards_per_rack), i // shards_per_rack, i)
            for i in range(shards)]


def grown(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, in a rack and region of its own."""
    return [*tree, Shard(*(max(s[k] for s in tree) + 1 for k in range(3)), weight)]


def _draw(key: Column, level: str, node: int, weight: float) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.lit(float(weight))


def _descend(key: Column, tree: Sequence[Shard], level: int) -> Column:
    """The shard that ``key`` reaches below this level."""
    children = sorted({s[level] for s in tree})
    below = {c: [s for s in tree if s[level] == c] for c in children}
    if level == 2:
        reached = {c: F.lit(c) for c in children}
    else:
        reached = {c: _descend(key, below[c], level + 1) for c in children}
    if len(children) == 1:
        return reached[children[0]]
    winner = F.array_min(F.array(*[
        F.struct(_draw(key, Shard._fields[level], c, sum(s.weight for s in below[c])).alias("draw"),
                 F.lit(c).alias("child")) for c in children]))["child"]
    chosen = reached[children[-1]]
    for c in reversed(children[:-1]):
        chosen = F.when(winner == c, reached[c]).otherwise(chosen)
    return chosen


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of every key; null keys share one shard."""
    return _descend(key, [s for s in tree if s.weight > 0], 0).cast("int")


def assign(df: DataFrame, key: str = "doc_id", text: str = "text",
           tree: Sequence[Shard] | None = None) -> DataFrame:
    """One row per row of ``df``: the key, text size and checksum, shard and slot.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum
    (null texts count as empty).  ``slot`` numbers the rows of a shard from 0
    without gaps, in an order shuffled by key.  ``grown_shard`` is the shard
    after one more shard has been added.  Only these narrow rows are shuffled.
    """
    tree = tree or layout(8)
    body = F.coalesce(F.col(text), F.lit(""))
    placed = cut_lineage(df.select(
        F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        shard_of(F.col(key), grown(tree)).alias("grown_shard")))
    mixed = F.xxhash64(F.col(key), F.lit("slot"))
    buckets = bucket_count(placed.count() // len(tree))
    return total_before(
        placed.withColumn("_order", mixed).withColumn("_cut", F.pmod("_order", F.lit(buckets))),
        "shard", "_cut", ["_order", key, "size", "text_crc32"], F.lit(1), "slot").drop("_order", "_cut")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards, with their slot and their shard after growth."""
    return assign(documents(spark, data_dir, "doc_id", "text")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
