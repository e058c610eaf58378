"""Groups of things joined by links, given as a table of pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import run_folder
from rivulet.sources import fs


def smallest_connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """Every ``node`` of the links with ``label``, the smallest node that a chain of links joins it with.

    Each pass gives a node the smallest label among its own and its
    neighbours', and then that label's own label, so that labels also travel
    along long chains in few passes.  Passes are written to the shared folder,
    where the one before is then removed; no node's links are ever gathered.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "connected")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("near"))
    edges = stored(pairs.unionAll(pairs.select("near", "node")).distinct(), "edges")
    labels = stored(edges.groupBy("node").agg(F.min("near").alias("near")).select(
        "node", F.col("node").alias("old"), F.least("node", "near").alias("label")), "pass=0")
    number = 0
    while not labels.filter("label <> old").isEmpty():
        now = labels.select("node", "label")
        least_near = edges.join(now.withColumnRenamed("node", "near"), "near").groupBy("node").agg(
            F.min("label").alias("near_label"))
        spread = now.join(least_near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near_label").alias("label"))
        of_label = spread.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(spread.join(of_label, "label").select("node", "old", F.least("label", "next").alias("label")),
                        f"pass={number + 1}")
        fs.remove(spark, f"{folder}/pass={number}")
        number += 1
    return labels.select("node", "label")
