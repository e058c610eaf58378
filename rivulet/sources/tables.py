"""Parquet tables in a folder, in batch and as file streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.sources import fs


# Most new files in one micro-batch, so that a long backlog is read in steps.
FILES_PER_TRIGGER = 64


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir`` (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` narrows the scan's ReadSchema early."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read a table as a file stream.

    A table stored as a folder of part files streams from that folder.  A
    table stored as one file streams from its parent folder restricted to
    that file name (file streams need a folder to watch), so files landed
    there later under the same name pattern are picked up too.  A micro-batch
    takes ``FILES_PER_TRIGGER`` files unless ``max_files_per_trigger`` is given.
    """
    path = table_path(data_dir, name)
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger or FILES_PER_TRIGGER)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def from_local(spark: SparkSession, data, schema=None) -> DataFrame:
    """Distribute a small local collection or pandas frame."""
    return spark.createDataFrame(data, schema)


def _uniform_int(seed: int, column_no: int, low: int, high: int) -> Column:
    span = high - low
    return (F.lit(low) + F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(column_no)),
                                F.lit(span))).cast("long")


def random_int_table(spark: SparkSession, rows: int, cols: Sequence[str] = ("x",),
                     low: int = 0, high: int = 10, seed: int = 0,
                     partitions: int | None = None) -> DataFrame:
    """Uniform integers in ``[low, high)``, one column per name in ``cols``.

    Values are a hash of the row id and the seed, so the table is the same
    however it is partitioned and whichever task recomputes it.
    """
    if high <= low:
        raise ValueError("high must exceed low")
    base = spark.range(0, rows, 1, partitions)
    return base.select(*[_uniform_int(seed, i, low, high).alias(c)
                         for i, c in enumerate(cols)])
