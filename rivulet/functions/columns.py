"""Small column-level steps: derived columns, predicates and conversions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# City bounding box of the ride data: longitude and latitude ranges, inclusive.
CITY_BOX = {"lon": (-74.05, -73.7), "lat": (40.5, 41.0)}


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    return df.withColumn(name, F.lit(value))


def with_difference(df: DataFrame, a: str, b: str, name: str = "c") -> DataFrame:
    return df.withColumn(name, F.col(a) - F.col(b))


def sign_flag(col: Column | str, sign: str = "positive") -> Column:
    """``col > 0`` for 'positive', ``col < 0`` for 'negative'; zero is false."""
    c = F.col(col) if isinstance(col, str) else col
    if sign == "positive":
        return c > 0
    if sign == "negative":
        return c < 0
    raise ValueError("sign must be 'positive' or 'negative'")


def with_sign_flag(df: DataFrame, col: str, name: str = "flag",
                   sign: str = "positive") -> DataFrame:
    return df.withColumn(name, sign_flag(col, sign))


def square(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """``x * x`` keeps the integer type (``pow`` would give a double)."""
    return df.withColumn(name or f"{col}_squared", F.col(col) * F.col(col))


def pair_with_one(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col), F.lit(1).alias("one"))


def project(df: DataFrame, cols: Sequence[str], renames: Mapping[str, str] | None = None,
            drop: Sequence[str] = ()) -> DataFrame:
    renames = renames or {}
    kept = [c for c in cols if c not in drop]
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in kept])


def is_even(col: Column | str) -> Column:
    return F.pmod(F.col(col) if isinstance(col, str) else col, F.lit(2)) == 0


def filter_even(df: DataFrame, col: str) -> DataFrame:
    return df.filter(is_even(col))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    return df.filter(F.col(col) == F.lit(value))


def in_box(lon: str, lat: str, box: Mapping = CITY_BOX) -> Column:
    """Point inside the box, bounds inclusive.

    Coordinates are 32-bit floats compared, widened exactly, with 64-bit
    bounds, so a coordinate written ``-74.05`` (stored as -74.050003...)
    falls outside.  NULL coordinates never qualify.
    """
    (lon_lo, lon_hi), (lat_lo, lat_hi) = box["lon"], box["lat"]
    return (F.col(lon).isNotNull() & F.col(lat).isNotNull()
            & F.col(lon).between(F.lit(lon_lo), F.lit(lon_hi))
            & F.col(lat).between(F.lit(lat_lo), F.lit(lat_hi)))


def filter_bbox(df: DataFrame, points: Sequence[tuple[str, str]],
                box: Mapping = CITY_BOX) -> DataFrame:
    """Keep rows whose every (lon, lat) point lies inside ``box``."""
    cond = F.lit(True)
    for lon, lat in points:
        cond = cond & in_box(lon, lat, box)
    return df.filter(cond)


def add_interval(ts: Column | str, duration: str) -> Column:
    """Timestamp plus a duration such as ``'2 hours'``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c + F.expr(f"INTERVAL {duration}")


_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_int(col: Column | str) -> Column:
    """Strict integer text to 64-bit integer, else NULL.

    After trimming ASCII white space the text must be an optional sign and
    ASCII digits within the signed 64-bit range ('-0' is 0).
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^[ \t\n\r\f\u000B]+|[ \t\n\r\f\u000B]+$", "")
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))


def format_change(delta: Column | str, label: Column | str, group: Column | str) -> Column:
    """Printable change line: ``+3 <label> (<group>)`` or ``-2 <label> (<group>)``.

    NULL when the label is NULL.
    """
    d = F.col(delta) if isinstance(delta, str) else delta
    lab = F.col(label) if isinstance(label, str) else label
    grp = F.col(group) if isinstance(group, str) else group
    signed = F.concat(F.when(d > 0, F.lit("+")).otherwise(F.lit("")), d.cast("string"))
    return F.when(lab.isNotNull(),
                  F.concat(signed, F.lit(" "), lab, F.lit(" ("), grp, F.lit(")")))


def compute_once(df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """Project ``keep`` plus the named expressions, each evaluated once per row.

    The expressions come out of a generator (``inline`` of a one-element
    array).  The optimizer pushes later filters down only to the
    generator's output, so a filter on a field derived from an expensive
    expression (a JSON parse, a message split) reads the computed value
    instead of being rewritten into one fresh copy of the expression per
    predicate.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()]))))
