"""A lasting archive that holds every message of a stream exactly once.

A message is identified by ``(topic, partition, offset)``.  Each micro-batch
drops the messages that the archive already holds, however long ago they
came, and adds the others.  The archive is laid out by blocks of offsets, so
that a batch is compared only with the blocks it touches; no state grows
with the archive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from rivulet.sources import fs
from rivulet.sources.topics import ENVELOPE_SCHEMA
from rivulet.streaming.runner import BATCH_COL, run_to_end

MESSAGE = ["topic", "partition", "offset"]
COLUMNS = [*MESSAGE, "timestamp", "timestampType", "key", "value"]
BLOCK = "block"
BLOCK_OFFSETS = 10_000_000
FILE_OFFSETS = 1_000_000

_SCHEMA = StructType([ENVELOPE_SCHEMA[c] for c in COLUMNS]).add(BLOCK, LongType()).add(BATCH_COL, LongType())


def _offsets(size: int) -> Column:
    return F.floor(F.col("offset") / size)


def _not_archived(new: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """The messages of a batch that no earlier batch has archived.

    Of the blocks that the batch touches, only offsets between a topic's lowest
    and highest one in the batch are compared.  A stream that moves on therefore
    skips almost all archived files, and one that is read again does not.
    """
    spark = new.sparkSession
    # One row per topic, partition and block of offsets in the batch.
    touched = new.dropna(subset=MESSAGE).groupBy("topic", BLOCK).agg(F.min("offset"), F.max("offset")).collect()
    paths, spans = [], {}
    for topic, block, low, high in touched:
        path = f"{folder}/{BLOCK}={block}"
        if fs.exists(spark, path):
            paths.append(path)
            lowest, highest = spans.get(topic, (low, high))
            spans[topic] = min(low, lowest), max(high, highest)
    if not paths:
        return new
    near = reduce(or_, [(F.col("topic") == topic) & F.col("offset").between(*span) for topic, span in spans.items()])
    older = spark.read.schema(_SCHEMA).option("basePath", folder).parquet(*paths).filter(near & (F.col(BATCH_COL) < batch_id))
    return new.join(older.select(*MESSAGE), MESSAGE, "left_anti")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived message, as received."""
    if not any(name.startswith(f"{BLOCK}=") for name in fs.list_names(spark, folder)):
        return spark.createDataFrame([], _SCHEMA).select(*COLUMNS)
    return spark.read.schema(_SCHEMA).parquet(folder).select(*COLUMNS)


def archive_stream(messages: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Add the messages of a stream to the archive in ``folder``.

    A batch repeated after a stop ignores what its first attempt wrote and
    replaces it, so that no message is lost or there twice.
    """
    folder = folder.rstrip("/")

    def add(batch: DataFrame, batch_id: int) -> None:
        block = F.xxhash64("topic", "partition", _offsets(BLOCK_OFFSETS)).alias(BLOCK)
        new = batch.select(*COLUMNS, block).dropDuplicates(MESSAGE)
        # Nothing is older than the first batch, which is then needed only once.
        kept = _not_archived(new.persist(), folder, batch_id) if batch_id > 0 else new
        kept = kept.select(*COLUMNS, BLOCK, F.lit(batch_id).cast("long").alias(BATCH_COL))
        kept.repartition("topic", "partition", _offsets(FILE_OFFSETS)).write.partitionBy(BLOCK, BATCH_COL).option(
            "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(folder)
        new.unpersist()

    run_to_end(messages, checkpoint, handler=add, trigger=trigger)
