"""Numeric profiles of integer columns.

Deviations use the population formula (divisor n).  An empty input sums
to 0, not NULL, matching the fold-with-zero definition of a total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return df.groupBy(*by).count()


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """One row: n, distinct_values, total, mean, stdev_pop, min, max."""
    c = F.col(col)
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(c).alias("distinct_values"),
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("total"),
        F.avg(c).alias("mean"),
        F.stddev_pop(c).alias("stdev_pop"),
        F.min(c).cast("long").alias("min"),
        F.max(c).cast("long").alias("max"))


def grouped_stats(df: DataFrame, keys: str | Sequence[str], col: str) -> DataFrame:
    """Per key: mean, minimum and maximum of ``col``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.avg(col).alias(f"mean_{col}"),
                                 F.min(col).alias(f"min_{col}"),
                                 F.max(col).alias(f"max_{col}"))
