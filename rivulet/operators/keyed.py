"""Keyed tables: one row per primary key, last write winning.

There is no in-place MERGE on plain Parquet, so a merge produces a new
version of the table.  The winner per key is a ``max_by`` aggregate over
``(order..., source)``: partial aggregation keeps one candidate per key
and task before the shuffle, so a key written millions of times costs no
more than its share of the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SRC = "_source_rank"


def upsert_by_key(current: DataFrame, changes: DataFrame, keys: Sequence[str],
                  order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Merge ``changes`` into ``current``: per key, the row with the greatest
    ``order`` tuple; on a tie a change beats the current row.

    Replaying the same changes gives the same table, because equal changes
    are identical rows.
    """
    keys, order = list(keys), list(order)
    columns = list(columns or current.columns)
    cand = (current.select(*columns).withColumn(_SRC, F.lit(0))
            .unionByName(changes.select(*columns).withColumn(_SRC, F.lit(1))))
    others = [c for c in columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order, _SRC)).alias("_row")
    merged = cand.groupBy(*keys).agg(best)
    return merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*columns)
