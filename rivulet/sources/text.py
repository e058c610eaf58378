"""Plain text files: one row per line, each file its own corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text(spark: SparkSession, paths: str | Sequence[str],
              corpus_col: str = "book", line_col: str = "line") -> DataFrame:
    """Lines of text files as ``(corpus, line)``, the corpus being the file name.

    Files are split across tasks by Spark's text reader, so a single huge
    file is read in parallel; line order is not needed by any corpus
    statistic.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths))
    return df.select(F.col("_metadata.file_name").alias(corpus_col),
                     F.col("value").alias(line_col))
