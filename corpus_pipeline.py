"""From raw documents to training shards.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data folder)
and returns a table; all but the last keep the columns of ``documents``.
Every stage's result is written as Parquet and read again by the next one, so
that a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import contamination, mixing, quality_rules, shards, shingle_join
from rivulet.session import run_folder
from rivulet.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    return quality_rules.judge(docs, name="_quality").filter("_quality.kept").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each near-duplicate group."""
    first = shingle_join.near_duplicates(docs).filter("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes benchmark passages, and documents that consist mostly of them."""
    items = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    return (contamination.remove_overlap(docs, items)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that each source meets its target weight."""
    return mixing.mixed(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the training shard of every document."""
    return docs.withColumn("shard", shards.shard_of(F.col("doc_id"), shards.layout(8)))


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("source_mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    folder = run_folder(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
