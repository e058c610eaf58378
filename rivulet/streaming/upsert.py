"""Continuous keyed upserts into a table cut into buckets of keys.

Each micro-batch rewrites only the buckets whose keys it touches, into
``<root>/buckets/batch_id=<n>/_bucket=<b>``, and then notes in
``<root>/versions/batch_id=<n>`` which batch holds the newest copy of every
bucket.  A reader takes the newest such note, so it always sees a whole table
after whole micro-batches, and reads each row once.  A batch repeated after a
restart rewrites its own folders with the same rows; the base table and
earlier versions are never overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.keyed import upsert_by_key
from rivulet.sources import fs
from rivulet.streaming.runner import batch_folder, newest_finished, run_to_end

# A table gets a bucket for so many rows of its base, and at least LEAST_BUCKETS.
BUCKET_ROWS, LEAST_BUCKETS = 500_000, 8


class Version(NamedTuple):
    """``written``: the batch that wrote each bucket last, one entry per bucket that has rows."""

    buckets: int
    written: dict[int, int]


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _version(spark: SparkSession, root: str, before: int | None = None) -> Version | None:
    newest = newest_finished(spark, f"{root}/versions", before=before)
    if newest is None:
        return None
    rows = spark.read.schema("buckets int, bucket int, written long").parquet(batch_folder(f"{root}/versions", newest)).collect()
    return Version(rows[0].buckets, {r.bucket: r.written for r in rows if r.bucket is not None})


def _read(spark: SparkSession, base: DataFrame, root: str, written: dict[int, int]) -> DataFrame:
    folders = [f"{batch_folder(f'{root}/buckets', n)}/_bucket={b}" for b, n in sorted(written.items())]
    return spark.read.schema(base.schema).parquet(*folders) if folders else base.limit(0)


def _store(spark: SparkSession, rows: DataFrame, root: str, batch_id: int, keys: Sequence[str], version: Version) -> None:
    """Writes the buckets of ``rows`` and then the note that makes them current."""
    folder = batch_folder(f"{root}/buckets", batch_id)
    (rows.withColumn("_bucket", _bucket(keys, version.buckets)).repartition("_bucket").sortWithinPartitions("_bucket")
     .write.mode("overwrite").partitionBy("_bucket").parquet(folder))
    fresh = [int(n.removeprefix("_bucket=")) for n in fs.list_names(spark, folder) if n.startswith("_bucket=")]
    entries = sorted((version.written | dict.fromkeys(fresh, batch_id)).items()) or [(None, None)]
    (spark.createDataFrame([(version.buckets, *e) for e in entries], "buckets int, bucket int, written long").coalesce(1)
     .write.mode("overwrite").parquet(batch_folder(f"{root}/versions", batch_id)))


def current_version(spark: SparkSession, base: DataFrame, root: str, until: int | None = None) -> DataFrame:
    """The table after all batches (up to ``until`` if given); ``base`` before the first one."""
    version = _version(spark, root, None if until is None else until + 1)
    return _read(spark, base, root, version.written) if version else base


def upsert_stream(spark: SparkSession, base: DataFrame, writes: DataFrame, root: str,
                  checkpoint: str, keys: Sequence[str], order: Sequence[str],
                  trigger: dict | None = None) -> DataFrame:
    """Merge the write stream into ``base`` batch by batch; return the final table.

    The base table is copied into buckets once, before the first batch.
    """
    root = root.rstrip("/")
    if not _version(spark, root):
        _store(spark, base, root, -1, keys, Version(max(LEAST_BUCKETS, base.count() // BUCKET_ROWS), {}))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = _version(spark, root, before=batch_id)
        newest = upsert_by_key(base.limit(0), batch, keys, order, base.columns).persist()
        touched = [r[0] for r in newest.select(_bucket(keys, version.buckets)).distinct().collect()]
        if touched:
            current = _read(spark, base, root, {b: version.written[b] for b in touched if b in version.written})
            _store(spark, upsert_by_key(current, newest, keys, order), root, batch_id, keys, version)
        newest.unpersist()

    run_to_end(writes, checkpoint, mode="append", handler=merge, trigger=trigger)
    return current_version(spark, base, root)
