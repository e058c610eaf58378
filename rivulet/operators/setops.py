"""Set operations over bags of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Bag union by column name: every row of both, repeats kept."""
    return left.unionByName(right)
