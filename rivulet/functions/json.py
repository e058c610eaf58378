"""Typed reads of JSON payloads.

A payload is parsed once into a VARIANT (``try_parse_json`` gives NULL for
text that is not JSON), and fields are read with exact type checks: a
string field is taken only when the JSON value is a string, an integer
field only when it is a JSON integer that fits in 64 bits.  Missing,
``null`` or differently typed values become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import compute_once

_OBJECT_START = r"^[ \t\n\r]*\{"


# Largest text that a VARIANT can hold, in bytes.
_MOST_BYTES = 128 * 1024 * 1024


def accept_repeated_keys(spark: SparkSession) -> None:
    """JSON lets an object repeat a key; the last value counts."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json(text: Column) -> Column:
    """VARIANT of the text, or NULL when it is not valid JSON.

    The parser stops after the first value, so the text is parsed inside an
    array that ends with a hash of it: anything after the value shifts or
    breaks that end.  A text too large for a VARIANT raises an error, as it
    cannot be told from invalid JSON otherwise.
    """
    mark = F.xxhash64(text)
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    parsed = F.element_at(F.transform(F.array(whole), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "bigint") == mark, F.variant_get(v, "$[0]", "variant"))), 1)
    return F.when(F.octet_length(text) > _MOST_BYTES - 64,
                  F.raise_error(F.lit("JSON text exceeds 128 MiB")).cast("variant")).otherwise(parsed)


def parse_objects(df: DataFrame, text: Column, keep: Sequence[str], out: str = "_v") -> DataFrame:
    """Rows whose ``text`` is a JSON object, with the parsed VARIANT in ``out``.

    The parse runs inside a generator, so later filters on fields of
    ``out`` stay above it instead of being rewritten by the optimizer into
    one fresh parse per predicate.  Valid JSON whose first non-blank
    character is ``{`` is an object, which avoids describing the whole
    value to learn its kind.
    """
    accept_repeated_keys(df.sparkSession)
    parsed = compute_once(df.select(*keep, text.alias("_text")), [*keep, "_text"],
                          {out: parse_json(F.col("_text"))})
    return parsed.filter(F.col(out).isNotNull() & F.col("_text").rlike(_OBJECT_START)).drop("_text")


def json_kind(v: Column) -> Column:
    """Upper-case type name of a VARIANT value (OBJECT<...>, ARRAY<...>, STRING...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def string_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    item = F.variant_get(v, path, "variant")
    return F.when(json_kind(item) == F.lit("STRING"), F.variant_get(item, "$", "string"))


def int64_field(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer within 64 bits, else NULL."""
    item = F.variant_get(v, path, "variant")
    return F.when(json_kind(item) == F.lit("BIGINT"), F.variant_get(item, "$", "bigint"))


def array_field(v: Column, path: str) -> Column:
    """The elements at ``path`` when it is a JSON array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def strings_of_elements(elements: Column, field: str) -> Column:
    """For each element, its ``field`` when a string; elements without one are skipped."""
    picked = F.transform(elements, lambda e: string_field(e, f"$.{field}"))
    return F.filter(picked, lambda t: t.isNotNull())


def to_json_bytes(v: Column) -> Column:
    """Serialise a VARIANT back to UTF-8 JSON bytes."""
    return F.encode(F.to_json(v), "UTF-8")


def extract_json(df: DataFrame, col: Column | str, fields: dict[str, str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Typed top-level fields of JSON-object payloads; other rows are dropped.

    ``fields`` maps a field name to ``'string'`` or ``'bigint'``; fields not
    named are ignored.
    """
    text = F.col(col) if isinstance(col, str) else col
    objects = parse_objects(df, text, list(keep))
    v = F.col("_v")
    getters = {"string": string_field, "bigint": int64_field}
    return objects.select(*keep, *[getters[t](v, f"$.{name}").alias(name)
                                   for name, t in fields.items()])
