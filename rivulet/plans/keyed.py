"""The keyed table ``kv_base`` (uuid primary key) and its write log ``kv_writes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.functions.columns import with_constant
from rivulet.operators.keyed import upsert_by_key
from rivulet.operators.ordered import RANGE_ROWS, number_by_key
from rivulet.sources.tables import read_table, stream_table
from rivulet.streaming.runner import every, stream_folders
from rivulet.streaming.upsert import upsert_stream

KEY = ["uuid"]
ORDER = ["written_at", "write_id"]
COLUMNS = ["uuid", "user", "title", "written_at", "write_id"]

# One row per uuid: the candidate with the greatest (written_at, write_id), writes winning ties.
KEYED_TABLE_UPSERT_SQL = """
WITH cand AS (
  SELECT uuid, "user", title, written_at, write_id, 0 AS src FROM kv_base
  UNION ALL
  SELECT uuid, "user", title, written_at, write_id, 1 AS src FROM kv_writes)
SELECT uuid, "user", title, written_at, write_id FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY written_at DESC, write_id DESC, src DESC)
         AS rn FROM cand) WHERE rn = 1
"""

KEYED_TABLE_UPSERT_STREAM_SQL = KEYED_TABLE_UPSERT_SQL


def keyed_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after merging the whole write log, last write winning."""
    base = read_table(spark, data_dir, "kv_base", COLUMNS)
    writes = read_table(spark, data_dir, "kv_writes", COLUMNS)
    return upsert_by_key(base, writes, KEY, ORDER, COLUMNS)


def keyed_table_upsert_stream(spark: SparkSession, data_dir: str, table_root: str | None = None,
                              checkpoint: str | None = None, interval: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The write log applied as a stream; each micro-batch rewrites the buckets of keys that it changed."""
    base = read_table(spark, data_dir, "kv_base", COLUMNS)
    writes = stream_table(spark, data_dir, "kv_writes",
                          max_files_per_trigger=max_files_per_trigger).select(*COLUMNS)
    checkpoint, table_root = stream_folders(spark, "keyed_table_upsert_stream", checkpoint, table_root)
    return upsert_stream(spark, base, writes, table_root, checkpoint, KEY, ORDER, every(interval))


# Every version of every key, numbered in write order, with the time its successor was written.
KEYED_TABLE_HISTORY_SQL = """
WITH versions AS (
  SELECT uuid, "user", title, written_at, write_id, 0 AS src FROM kv_base
  UNION ALL
  SELECT DISTINCT ON (write_id) uuid, "user", title, written_at, write_id, 1 AS src FROM kv_writes)
SELECT uuid, row_number() OVER w AS version, "user", title, written_at, write_id,
       lead(written_at) OVER w AS replaced_at
FROM versions WINDOW w AS (PARTITION BY uuid ORDER BY written_at, write_id, src)
"""


def keyed_table_history(spark: SparkSession, data_dir: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Every version of every key with the time it held, for audits and looking back.

    The table as it stood at a time ``t`` is the rows with ``written_at <= t``
    whose ``replaced_at`` is later than ``t`` or NULL.
    """
    base = with_constant(read_table(spark, data_dir, "kv_base", COLUMNS), "_source", 0)
    log = read_table(spark, data_dir, "kv_writes", COLUMNS)
    writes = log.dropDuplicates(["write_id"])
    versions = base.unionByName(with_constant(writes, "_source", 1))
    # Replays may be counted: they only decide how long histories are cut.
    counted = base.select(*COLUMNS).unionByName(log)
    numbered = number_by_key(versions, KEY, [*ORDER, "_source"], "version", "replaced_at", range_rows, counted)
    return numbered.select("uuid", "version", "user", "title", "written_at", "write_id", "replaced_at")
