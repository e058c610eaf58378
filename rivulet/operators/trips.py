"""Trips: the state of each ride after its last message, its fare, and demand by place and hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.columns import add_interval, in_box
from rivulet.operators.ordered import running_max_by_key
from rivulet.operators.rides import parse_rides
from rivulet.operators.windows import last_window_start

ARRIVAL = ["timestamp", "partition", "offset"]
_FARE = ["paymentType", "tip", "tolls", "totalFare"]
_USABLE = "rideId IS NOT NULL AND coalesce(isStart IN ('START', 'END'), false)"


def unusable_messages(msgs: DataFrame) -> DataFrame:
    """Ride messages that belong to no trip, each once, as received."""
    envelope = ["partition", "offset", "timestamp", "value"]
    return parse_rides(msgs, keep=envelope).filter(f"NOT ({_USABLE})").select(*envelope).dropDuplicates(
        ["partition", "offset"])


def last_messages(rides: DataFrame) -> DataFrame:
    """One row per ride: its last END message or, without one, its last START message.

    ``rides`` are parsed ride messages with their arrival columns.  The last
    message is a ``max_by``, computed partially before the shuffle.
    """
    fields = ["isStart", "taxiId", "driverId", "startTime", "endTime", "startLon", "startLat", "endLon",
              "endLat", "passengerCnt"]
    ended = F.col("isStart") == "END"
    last = F.max_by(F.struct(*fields), F.struct(ended, *ARRIVAL)).alias("m")
    trips = rides.filter(_USABLE).groupBy("rideId").agg(last).select("rideId", "m.*")
    return trips.select(
        "rideId", ended.alias("finished"), "taxiId", "driverId", "startTime",
        F.when(ended, F.col("endTime")).alias("endTime"), "startLon", "startLat", "endLon", "endLat",
        (in_box("startLon", "startLat") & in_box("endLon", "endLat")).alias("in_box"), "passengerCnt")


def with_fares(trips: DataFrame, fares: DataFrame, within: str = "2 hours") -> DataFrame:
    """Trips with the last fare message whose start lies before the trip's end, by at most ``within``.

    Fares are first reduced to the last one per ride and start time, so that a
    ride id with a large share of all fares brings at most one row per second
    into the join.
    """
    last = F.max_by(F.struct(*_FARE), F.struct(*ARRIVAL)).alias("fare")
    starts = fares.filter("rideId IS NOT NULL AND startTime IS NOT NULL").groupBy("rideId", "startTime").agg(
        last, F.max(F.struct(*ARRIVAL)).alias("arrival"))
    starts = starts.select(F.col("rideId").alias("fare_ride"), F.col("startTime").alias("fare_start"),
                           "fare", "arrival")
    near = ((F.col("rideId") == F.col("fare_ride")) & (F.col("endTime") > F.col("fare_start"))
            & (F.col("endTime") <= add_interval("fare_start", within)))
    others = [c for c in trips.columns if c != "rideId"]
    matched = trips.join(starts, near, "left").groupBy("rideId").agg(
        F.first(F.struct(*others)).alias("trip"), F.max_by("fare", "arrival").alias("fare"))
    return matched.select("rideId", "trip.*", *[F.col(f"fare.{c}").alias(c) for c in _FARE])


def timed(trips: DataFrame) -> DataFrame:
    """Finished trips that do not end before they start."""
    return trips.filter("finished AND startTime <= endTime")


def shifts(trips: DataFrame, split: bool, rest: str = "8 hours") -> DataFrame:
    """Working shifts per driver: a trip that starts at least ``rest`` after all of the
    driver's earlier trips have ended opens a new one.

    ``trips`` have fares and are cut by ``ordered.in_ranges`` over ``driverId``
    and ``startTime``; ``split`` tells whether any driver was cut.  Time with
    several trips under way counts once.
    """
    driver, order = ["driverId"], ["startTime", "rideId"]
    before = running_max_by_key(trips, split, driver, order, "endTime", "_free_at", current=False)
    opens = F.col("_free_at").isNull() | (F.col("startTime") >= add_interval("_free_at", rest))
    begun = running_max_by_key(before, split, driver, order, F.when(opens, F.col("startTime")), "shift_start")
    busy = F.unix_seconds("endTime") - F.unix_seconds(F.greatest("startTime", "_free_at"))
    return begun.groupBy("driverId", "shift_start").agg(
        F.max("endTime").alias("shift_end"), F.count(F.lit(1)).alias("rides"),
        F.sum(F.greatest(busy, F.lit(0))).alias("busy_seconds"),
        F.sum(F.col("totalFare").cast("double")).alias("total_fare"),
        F.sum(F.col("tip").cast("double")).alias("total_tip"))


def map_cell(degrees: str, cells_per_degree: int) -> Column:
    return F.floor(F.col(degrees).cast("double") * cells_per_degree).cast("int")


def quotes(trips: DataFrame, cells_per_degree: int = 20) -> DataFrame:
    """Median and 90 % quantile of duration and of fare without tip, per start and end cell.

    Quantiles are values that occur.  Equal values are counted before the
    shuffle, so a busy route sends its different durations and fares only.
    """
    cells = [map_cell(c, cells_per_degree).alias(n) for c, n in (
        ("startLon", "from_lon"), ("startLat", "from_lat"), ("endLon", "to_lon"), ("endLat", "to_lat"))]
    seconds = (F.unix_seconds("endTime") - F.unix_seconds("startTime")).alias("seconds")
    fare = (F.col("totalFare").cast("double") - F.col("tip").cast("double")).alias("fare")

    def quantile(share: float, value: str, kind: str) -> Column:
        return F.expr(f"CAST(percentile_disc({share}) WITHIN GROUP (ORDER BY {value}) AS {kind})")

    return trips.select(*cells, seconds, fare).groupBy("from_lon", "from_lat", "to_lon", "to_lat").agg(
        F.count(F.lit(1)).alias("rides"),
        quantile(0.5, "seconds", "bigint").alias("median_seconds"), quantile(0.9, "seconds", "bigint").alias("p90_seconds"),
        F.count("fare").alias("fares"),
        quantile(0.5, "fare", "double").alias("median_fare"), quantile(0.9, "fare", "double").alias("p90_fare"))


def fare_estimates(trips: DataFrame, most: int = 1000) -> DataFrame:
    """``expected_fare`` of each trip: what other trips of about its duration cost per second.

    Durations are grouped in steps of 1/8 of a doubling, so there are at most a
    few hundred groups however many trips there are.  A trip's own fare is
    taken out of its group's sums.  These are whole hundredths, so they are exact and
    the estimate does not depend on that fare at all.  Fares count as 0 to
    ``most``.  Without other trips in its group all trips are used; without any
    other fare the estimate is NULL.
    """
    fare = F.least(F.greatest(F.col("totalFare").cast("double"), F.lit(0.0)), F.lit(float(most)))
    seconds = F.unix_seconds("endTime") - F.unix_seconds("startTime")
    known = F.col("totalFare").isNotNull()
    own = trips.select(
        "rideId", "driverId", "totalFare", seconds.alias("_s"), F.floor(8 * F.log2(seconds + F.lit(1))).alias("_group"),
        known.cast("long").alias("_n"), F.coalesce(F.round(fare * 100).cast("long"), F.lit(0)).alias("_fares"),
        F.when(known, seconds).otherwise(0).alias("_seconds"))
    sums = ["_n", "_fares", "_seconds"]
    groups = own.groupBy("_group").agg(*[F.sum(c).alias(f"_group{c}") for c in sums])
    groups = groups.select("*", *[F.sum(f"_group{c}").over(Window.partitionBy()).alias(f"_all{c}") for c in sums])
    # One row per group of durations, so its size does not grow with the trips.
    near = own.join(F.broadcast(groups), "_group")

    def rate(of: str) -> Column:
        n, fares, time = (F.col(f"{of}{c}") - F.col(c) for c in sums)
        return F.when(time > 0, F.col("_s") * fares / time).when(n > 0, fares / n) / 100

    return near.select("rideId", "driverId", "totalFare", F.coalesce(rate("_group"), rate("_all")).alias("expected_fare"))


def demand(trips: DataFrame, cells_per_degree: int = 100) -> DataFrame:
    """Pick-ups and drop-offs per UTC hour and map cell of ``1 / cells_per_degree`` degrees."""
    def stop(time: str, lon: str, lat: str, pickups: int):
        return F.struct(F.col(time).alias("time"), F.col(lon).alias("lon"), F.col(lat).alias("lat"),
                        F.lit(pickups).alias("pickup"))

    stops = trips.select(F.inline(F.array(stop("startTime", "startLon", "startLat", 1),
                                          stop("endTime", "endLon", "endLat", 0)))).filter("time IS NOT NULL")

    return stops.groupBy(last_window_start(F.col("time"), "1 hour").alias("hour_start"),
                         map_cell("lon", cells_per_degree).alias("cell_lon"),
                         map_cell("lat", cells_per_degree).alias("cell_lat")).agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs"))
