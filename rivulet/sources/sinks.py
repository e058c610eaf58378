"""Outputs: result tables, message publishing and versioned tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.sources import fs


def write_result(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                 partition_by: Sequence[str] = ()) -> None:
    """Write a whole result table; refuses to replace existing output by default."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def as_messages(df: DataFrame, value: str | None = None,
                key_cols: Sequence[str] = ()) -> DataFrame:
    """Broker messages ``(key, value)``: ``value`` as given (binary), or every
    column as one UTF-8 JSON object; ``key`` NULL unless key columns are named."""
    payload = F.col(value) if value else F.encode(F.to_json(F.struct(*df.columns)), "UTF-8")
    key = (F.encode(F.to_json(F.struct(*key_cols)), "UTF-8") if key_cols
           else F.lit(None).cast("binary"))
    return df.select(key.alias("key"), payload.cast("binary").alias("value"))


def publish(df: DataFrame, *, value: str | None = None, key_cols: Sequence[str] = (),
            bootstrap_servers: str | None = None, topic: str | None = None,
            path: str | None = None, mode: str = "errorifexists") -> None:
    """Publish each row as one message to a topic, or to a folder of Parquet
    messages with the same ``key, value`` columns."""
    messages = as_messages(df, value, key_cols)
    if bootstrap_servers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if not path:
        raise ValueError("give bootstrap_servers and topic, or path")
    messages.write.mode(mode).parquet(path)


def write_new_version(spark: SparkSession, df: DataFrame, table_root: str,
                      inputs: Sequence[str] = ()) -> str:
    """Write ``df`` as ``<table_root>/version=<n>``, one past the newest version.

    Earlier versions, and the job's ``inputs``, are never written to.
    """
    root = table_root.rstrip("/")
    for src in inputs:
        src = src.rstrip("/")
        if root == src or root.startswith(src + "/") or src.startswith(root + "/"):
            raise ValueError(f"output {table_root} overlaps input {src}")
    prefix = "version="
    versions = [int(n[len(prefix):]) for n in fs.list_names(spark, root) if n.startswith(prefix)]
    target = f"{root}/{prefix}{max(versions, default=0) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return target
