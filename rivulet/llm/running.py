"""Running totals within groups of any size.

A window over a whole group would put a hot group into one task.  Here each
group is cut into buckets of bounded size; totals run within a bucket, and a
second pass over one row per bucket supplies what lies before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def bucket_count(rows: int) -> int:
    """Buckets that keep a group of ``rows`` rows within bounds per bucket."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


def total_before(df: DataFrame, group: str, bucket: str, order: Sequence[str | Column],
                 value: Column, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Rows are ordered by bucket, then by ``order``, which must tell apart all
    rows but interchangeable ones.  Null groups form a group of their own.
    ``df`` is read twice, so it should be cheap to read.
    """
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    valued = df.withColumn("_value", value.cast("long"))
    starts = (valued.groupBy(F.col(group).alias("_group"), F.col(bucket).alias("_bucket"))
              .agg(F.sum("_value").alias("_total"))
              .select("_group", "_bucket",
                      F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    return (valued.withColumn("_inside", F.sum("_value").over(inside) - F.col("_value"))
            .join(starts, F.col(group).eqNullSafe(F.col("_group"))
                  & (F.col(bucket) == F.col("_bucket")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_value", "_inside", "_group", "_bucket", "_start"))
