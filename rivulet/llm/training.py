"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """A fold from 0 to ``folds - 1`` that depends on the key alone."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                   key: str = "doc_id", text: str = "text") -> tuple[list[str], list[int]]:
    """Texts and labels of at most ``rows`` rows of each label, 0 and 1, chosen by a hash of the key.

    The choice does not depend on the order of rows.  The sample goes to the
    driver, where the models are fitted.
    """
    kind = dict(labels.dtypes)[key]
    chosen = [row for value in (0, 1) for row in
              labels.filter(F.col(label) == value).select(key, F.col(label).cast("int"))
              .orderBy(F.xxhash64(key, F.lit("sample")), key).limit(rows).collect()]
    sample = docs.sparkSession.createDataFrame(chosen, f"`{key}` {kind}, _label int")
    found = (docs.select(key, F.coalesce(text, F.lit("")).alias("_body"))
             .join(F.broadcast(sample), key).select(key, "_body", "_label").collect())
    found.sort(key=lambda r: (str(r[0]), r[1]))
    return [r[1] for r in found], [r[2] for r in found]
