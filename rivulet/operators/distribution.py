"""How rows spread over partitions, and explicit redistribution.

Every assignment is a deterministic function of the row (or of Spark's
own sorted round-robin), so a recomputed task after an executor loss
sends each row to the same partition again and no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows per non-empty partition (``partition_id``, ``rows``).

    With ``partitions`` the rows are first spread round-robin over that many.
    """
    spread = df.repartition(partitions) if partitions else df
    return (spread.select(F.spark_partition_id().alias("partition_id"))
            .groupBy("partition_id").agg(F.count(F.lit(1)).alias("rows")))


def distribute(df: DataFrame, n: int, strategy: str = "random", key: str | None = None,
               seed: int = 17, id_col: str | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions and report each row's ``partition_id``.

    * ``random``: a seeded hash of ``id_col`` (or of all columns), uniform
      and repeatable;
    * ``round_robin``: Spark's round-robin repartition;
    * ``by_key``: hash partitioning on ``key``, so equal keys share a partition.
    """
    if n < 1:
        raise ValueError("n must be positive")
    if strategy == "round_robin":
        return df.repartition(n).withColumn("partition_id", F.spark_partition_id())
    if strategy == "by_key":
        if key is None:
            raise ValueError("by_key needs a key column")
        return df.repartition(n, F.col(key)).withColumn("partition_id", F.spark_partition_id())
    if strategy == "random":
        basis = [F.col(id_col)] if id_col else [F.col(c) for c in df.columns]
        return (df.repartition(n, F.xxhash64(F.lit(seed), *basis))
                .withColumn("partition_id", F.spark_partition_id()))
    raise ValueError("strategy must be 'random', 'round_robin' or 'by_key'")
