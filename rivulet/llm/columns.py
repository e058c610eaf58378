"""Adds a column that Python computes batch by batch, beside built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import ship_package

# Rows made at a time, to bound the memory of a Python worker.
ROWS = 1000


def with_made(df: DataFrame, inputs: list[str], made: dict[str, str],
              make: Callable[..., list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``made`` (name to type), which ``make`` builds from the ``inputs``.

    Columns of those names are replaced, after they served as inputs; all
    others stay as they are.
    """
    ship_package(df.sparkSession)
    kept = [c for c in df.columns if c not in made]
    sent = [*kept, *(c for c in dict.fromkeys(inputs) if c in made)]
    at = [sent.index(c) for c in inputs]
    out = df.select(*[F.col(f"`{c}`") for c in kept],
                    *[F.lit(None).cast(kind).alias(name) for name, kind in made.items()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            columns = part.columns
            yield pa.RecordBatch.from_arrays([*columns[:len(kept)], *make(*[columns[i] for i in at])], names=out.names)

    return df.select(*[F.col(f"`{c}`") for c in sent]).mapInArrow(run, out)
