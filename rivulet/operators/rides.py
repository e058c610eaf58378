"""Taxi rides and fares: cleaning, the ride/fare interval join and checks.

Rides and fares arrive as comma-separated messages.  A fare matches a
finished ride with the same ``rideId`` when the ride ends strictly after
the fare's start and at most two hours later.  The same join runs on
tables and, with event-time watermarks on both sides, on streams, where
the time bounds let Spark drop join state older than the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions import columns as P
from rivulet.functions.delimited import (FARE_FIELDS, RIDE_FIELDS, decode_payload,
                                         parse_delimited, with_reject_reason)
from rivulet.operators.ordered import running_max_before
from rivulet.operators.windows import duration_seconds, last_window_start

RIDE_COLUMNS = [f.name for f in RIDE_FIELDS]
MATCH_COLUMNS = ["rideId_fares", "startTime", "totalFare", "tip", "rideId", "endTime",
                 "driverId", "taxiId", "startLon", "startLat", "endLon", "endLat"]


def parse_rides(msgs: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed ride columns from every message, leniently (bad fields are NULL)."""
    return parse_delimited(msgs, RIDE_FIELDS, keep=keep)


def parse_fares(msgs: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed fare columns from every message, leniently (bad fields are NULL)."""
    return parse_delimited(msgs, FARE_FIELDS, keep=keep)


def message_rejects(msgs: DataFrame, fields) -> DataFrame:
    """Messages that do not give a complete typed record, with the reason."""
    out = with_reject_reason(msgs, decode_payload("value"), fields,
                             ["partition", "offset", "timestamp"])
    return out.filter(F.col("reason").isNotNull())


def ride_rejects(msgs: DataFrame) -> DataFrame:
    return message_rejects(msgs, RIDE_FIELDS)


def fare_rejects(msgs: DataFrame) -> DataFrame:
    return message_rejects(msgs, FARE_FIELDS)


def finished_in_box(rides: DataFrame, flag: str = "END", box=P.CITY_BOX) -> DataFrame:
    """Finished rides (``isStart`` exactly ``flag``) starting and ending in the box."""
    ended = P.filter_equals(rides, "isStart", flag)
    return P.filter_bbox(ended, [("startLon", "startLat"), ("endLon", "endLat")], box)


def _match_condition(fares: DataFrame, rides: DataFrame, within: str):
    return ((fares["rideId_fares"] == rides["rideId"])
            & (rides["endTime"] > fares["startTime"])
            & (rides["endTime"] <= P.add_interval(fares["startTime"], within)))


def _fare_side(fares: DataFrame) -> DataFrame:
    return fares.select(F.col("rideId").alias("rideId_fares"), "startTime", "totalFare", "tip")


def _ride_side(rides: DataFrame) -> DataFrame:
    return rides.select("rideId", "endTime", "driverId", "taxiId",
                        "startLon", "startLat", "endLon", "endLat")


def interval_join(fares: DataFrame, rides: DataFrame, within: str = "2 hours") -> DataFrame:
    """Fares joined to rides on ride id with ``start < end <= start + within``.

    Repeated rows on either side multiply.  Time is cut into stretches of
    ``within``: a ride that ends in one can only match fares that start in it
    or in the one before.  Every fare goes to these two, and both sides are
    shuffled by ride id and stretch, so a ride id with very many messages is
    compared stretch by stretch, in many tasks.  On streams the ride id alone is
    the key, which keeps each fare in the state once.
    """
    f, r = _fare_side(fares), _ride_side(rides)
    condition = _match_condition(f, r, within)
    if not f.isStreaming:
        span = duration_seconds(within) * 1_000_000
        stretch = F.floor(F.unix_micros("startTime") / span)
        f = f.withColumn("_fare_stretch", F.explode(F.array(stretch, stretch + 1)))
        r = r.withColumn("_stretch", F.floor(F.unix_micros("endTime") / span))
        condition = _match_condition(f, r, within) & (f["_fare_stretch"] == r["_stretch"])
    return f.join(r, condition, "inner").select(*MATCH_COLUMNS)


def unmatched_rides(rides: DataFrame, fares: DataFrame, within: str = "2 hours") -> DataFrame:
    """Rides for which no fare satisfies the interval match (anti join)."""
    f = fares.select(F.col("rideId").alias("rideId_fares"), "startTime")
    return rides.join(f, _match_condition(f, rides, within), "left_anti")


def driver_totals(matches: DataFrame) -> DataFrame:
    """Matches, summed fares and tips per driver (sums in double precision)."""
    return matches.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("totalFare").cast("double")).alias("total_fare"),
        F.sum(F.col("tip").cast("double")).alias("total_tip"))


def reconcile(fares: DataFrame, rides: DataFrame, within: str = "2 hours",
              period: str = "1 day") -> DataFrame:
    """Per driver and period: fares and rides, each split into matched and unmatched.

    A fare counts in the period of its start and is matched when some ride
    satisfies the interval match; a ride counts in the period of its end and
    is matched when some fare does.  Each side keeps its own driver id, and
    repeated messages count as often as they arrive.  Rows without a time
    fall in a NULL period.

    Each side is read once.  Equal messages are counted before the shuffle,
    and the messages of a ride id are cut into stretches of ``within``.  As a
    partner is at most one stretch away, every row also goes to the stretch
    where it may serve as one, so a hot ride id is spread over its stretches.
    """
    def side(df: DataFrame, ts: str, is_fare: bool) -> DataFrame:
        return df.select("rideId", "driverId", F.col(ts).alias("ts"), F.lit(is_fare).alias("is_fare"))

    counted = (side(fares, "startTime", True).unionByName(side(rides, "endTime", False))
               .groupBy("rideId", "driverId", "ts", "is_fare").agg(F.count(F.lit(1)).alias("n")))
    span = duration_seconds(within) * 1_000_000
    is_fare, at = F.col("is_fare"), F.unix_micros("ts")
    own = at - F.pmod(at, F.lit(span))
    placed = counted.select("*", at.alias("at"), F.posexplode(
        F.array(own, own + F.when(is_fare, span).otherwise(-span))).alias("is_guest", "stretch"))
    near = Window.partitionBy("rideId", "stretch").orderBy("at")
    partner = F.when(is_fare, F.max(~is_fare).over(near.rangeBetween(1, span))).otherwise(
        F.max(is_fare).over(near.rangeBetween(-span, -1)))
    known = F.col("rideId").isNotNull() & F.col("ts").isNotNull()
    checked = placed.withColumn("matched", known & F.coalesce(partner, F.lit(False))).filter("is_guest = 0")

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)

    return (checked.groupBy("driverId", last_window_start(F.col("ts"), period).alias("period_start"))
            .agg(total(is_fare, "fares"), total(is_fare & F.col("matched"), "matched_fares"),
                 total(is_fare & ~F.col("matched"), "unmatched_fares"),
                 total(~is_fare, "rides"), total(~is_fare & F.col("matched"), "matched_rides"),
                 total(~is_fare & ~F.col("matched"), "unmatched_rides")))


def late_messages(rides: DataFrame, ts: str = "endTime",
                  arrival: Sequence[str] = ("timestamp", "partition", "offset"),
                  delay_seconds: int = 1800) -> DataFrame:
    """Rows whose ``ts`` is more than ``delay_seconds`` behind the largest
    ``ts`` of the rows that arrived before them.

    The running maximum over the arrival order is computed range by range
    (see :mod:`rivulet.operators.ordered`), so no single task sees the
    whole table.
    """
    timed = rides.filter(F.col(ts).isNotNull())
    marked = running_max_before(timed, list(arrival), ts, "_high_mark")
    lag_us = F.unix_micros(F.col("_high_mark")) - F.unix_micros(F.col(ts))
    out = marked.withColumn("lag_seconds", F.floor(lag_us / F.lit(1_000_000)).cast("long"))
    return out.filter(lag_us > F.lit(delay_seconds * 1_000_000)).drop("_high_mark")
