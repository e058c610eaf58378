"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import cut_lineage


def _stars(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Links neighbours of every node to the smallest node among them.

    With ``smaller_only`` each node looks at its smaller neighbours and links
    itself as well; otherwise it links its larger neighbours.
    """
    seen = edges if smaller_only else edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    if smaller_only:
        linked = seen.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    else:
        linked = seen.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.filter("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Maps every node ``a`` that has a smaller one in its component to the smallest, ``b``.

    ``edges`` has two columns of one ordered type, in any direction, with
    repeats and loops allowed.  Alternates between the two kinds of stars until
    nothing changes, which takes a number of passes logarithmic in the size of
    a component; hot nodes are pre-aggregated and joined, never gathered.
    """
    a, b = edges.columns
    now = cut_lineage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .filter("a > b").distinct())
    mark = None
    while True:
        now = cut_lineage(_stars(_stars(now, False), True))
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now
        mark = seen
