"""Extension points for callers' own Python functions.

These are the slow path: built-in expressions stay in the JVM, while a
caller's function runs in Python workers.  Values travel in Arrow batches
and reach the function as plain Python values, so that integers stay exact
beside NULLs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rivulet.session import ship_package


def map_scalar(df: DataFrame, col: str, fn: Callable, return_type: DataType,
               out: str | None = None, vectorized: bool = False) -> DataFrame:
    """Add ``out`` = ``fn(value)`` for every value of ``col`` (NULL stays NULL).

    With ``vectorized=True``, ``fn`` takes and returns a whole pandas Series.
    """
    ship_package(df.sparkSession)
    if vectorized:
        udf = F.pandas_udf(fn, return_type)
    else:
        udf = F.udf(lambda v: None if v is None else fn(v), return_type, useArrow=True)
    return df.withColumn(out or f"{col}_mapped", udf(F.col(col)))


def flat_map(df: DataFrame, col: str, fn: Callable, element_type: DataType,
             out: str = "element", keep: Sequence[str] = ()) -> DataFrame:
    """One row per element of the list ``fn(value)`` returns (none for NULL)."""
    ship_package(df.sparkSession)
    udf = F.udf(lambda v: [] if v is None else list(fn(v)), ArrayType(element_type), useArrow=True)
    return df.select(*keep, F.explode(udf(F.col(col))).alias(out))


def fold_by_key(df: DataFrame, keys: Sequence[str], col: str, fn: Callable, zero,
                value_type: DataType, out: str = "folded") -> DataFrame:
    """Fold ``col`` per key with ``fn`` (associative, commutative) from ``zero``.

    Each partition folds its rows first, then the partial results of a key,
    at most one per partition, are folded together after a shuffle by key.
    ``zero`` is applied once per partition and once in the merge, so it must
    be neutral for ``fn``.  ``keys=()`` folds the whole column, an empty one
    to ``zero``; add a window column as a key to fold per window.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_fields = [f for k in keys for f in df.schema.fields if f.name == k]
    schema = StructType(key_fields + [StructField(out, value_type)])
    shape = to_arrow_schema(schema)

    def fold(rows: Iterator[tuple]) -> dict:
        acc: dict = {}
        for *key, value in rows:
            key = tuple(key)
            before = acc.get(key, zero)
            acc[key] = before if value is None else fn(before, value)
        return acc

    def table(acc: dict) -> pa.Table:
        columns = list(zip(*[(*k, v) for k, v in acc.items()], strict=True)) or [()] * len(shape)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, shape, strict=True)], schema=shape)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        yield from table(fold(rows)).to_batches()

    def merge(part: pa.Table) -> pa.Table:
        return table(fold(zip(*(part[n].to_pylist() for n in shape.names), strict=True)))

    partials = df.select(*keys, col).mapInArrow(partial, schema)
    if not keys:
        partials = partials.unionAll(df.sparkSession.createDataFrame([(zero,)], schema))
    return partials.groupBy(*keys).applyInArrow(merge, schema)
