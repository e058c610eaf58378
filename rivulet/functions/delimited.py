"""Lenient parsing of comma-separated messages.

Messages are split at every separator with no quoting.  Field ``i`` fills
the ``i``-th declared column; missing fields are NULL, extra fields are
ignored, and a numeric or time field that is empty or not a valid literal
of its type becomes NULL instead of failing the job (the session may run
in ANSI mode, so every conversion is a ``try_`` form).

Blanks around a number are ignored.  A whole number is a sign and digits; a
fractional one may have a point and an exponent, or be NaN or Infinity.
Hexadecimal numbers and type suffixes (``1.5d``) are not valid.
"""

from __future__ import annotations

import re

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import compute_once

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Field:
    name: str
    type: str  # one of: string, long, short, float, timestamp


# Field order of a taxi ride message; note endTime comes before startTime.
RIDE_FIELDS = (
    Field("rideId", "long"), Field("isStart", "string"),
    Field("endTime", "timestamp"), Field("startTime", "timestamp"),
    Field("startLon", "float"), Field("startLat", "float"),
    Field("endLon", "float"), Field("endLat", "float"),
    Field("passengerCnt", "short"), Field("taxiId", "long"),
    Field("driverId", "long"),
)

# Field order of a taxi fare message.
FARE_FIELDS = (
    Field("rideId", "long"), Field("taxiId", "long"), Field("driverId", "long"),
    Field("startTime", "timestamp"), Field("paymentType", "string"),
    Field("tip", "float"), Field("tolls", "float"), Field("totalFare", "float"),
)

_SQL_TYPES = {"long": "bigint", "short": "smallint", "float": "float"}


# What a cast to float takes but a data file does not mean: hexadecimal digits and type suffixes.
_SOURCE_CODE_NUMBER = r"[xX]|[0-9.][dDfF]\s*$"


def decode_payload(col: Column | str) -> Column:
    """UTF-8 bytes to text."""
    return (F.col(col) if isinstance(col, str) else col).cast("string")


def split_fields(text: Column, sep: str = ",") -> Column:
    """All pieces of ``text`` between separators, empty ones included."""
    return F.split(text, re.escape(sep), -1)


def parse_utc_time(text: Column, fmt: str = TIME_FORMAT) -> Column:
    """Wall-clock text in ``fmt`` read as UTC, whatever the session zone."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "XXX"))


def typed(text: Column, type_name: str) -> Column:
    """``text`` converted to ``type_name``; NULL when it is not a valid literal."""
    if type_name == "string":
        return text
    if type_name == "timestamp":
        return parse_utc_time(text)
    number = text.try_cast(_SQL_TYPES[type_name])
    return F.when(~text.rlike(_SOURCE_CODE_NUMBER), number) if type_name == "float" else number


def parse_delimited(df: DataFrame, fields: Sequence[Field], value_col: str = "value",
                    sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """One typed column per declared field, in a single projection."""
    split = compute_once(df, keep, {"_parts": split_fields(decode_payload(value_col), sep)})
    parts = F.col("_parts")
    cols = [typed(F.get(parts, i), f.type).alias(f.name) for i, f in enumerate(fields)]
    return split.select(*keep, *cols)


def with_reject_reason(df: DataFrame, value_text: Column, fields: Sequence[Field],
                       keep: Sequence[str], sep: str = ",", out: str = "reason") -> DataFrame:
    """Add ``out``: why a message does not give a complete typed record, or NULL.

    ``too_few_fields`` when the text is NULL or short; otherwise
    ``bad_field:<name>`` for the first field (in field order) that is empty
    or, for a numeric or time field, not a valid literal.  Every field is
    split and converted once, in its own projection, before the reasons are
    tested.
    """
    text = df.select(*keep, value_text.alias("_text"))
    split = compute_once(text, [*keep, "_text"], {"_parts": split_fields(F.col("_text"), sep)})
    flags = []
    for i, f in enumerate(fields):
        piece = F.get(F.col("_parts"), i)
        bad = piece == F.lit("")
        if f.type != "string":
            bad = bad | typed(piece, f.type).isNull()
        flags.append(bad.alias(f"_bad{i}"))
    checked = split.select(*keep, "_text", (F.col("_text").isNull()
                                           | (F.size("_parts") < len(fields))).alias("_short"),
                           *flags)
    reason = F.when(F.col("_short"), F.lit("too_few_fields"))
    for i, f in enumerate(fields):
        reason = reason.when(F.col(f"_bad{i}"), F.lit(f"bad_field:{f.name}"))
    return checked.select(*keep, F.col("_text").alias("value"), reason.alias(out))
