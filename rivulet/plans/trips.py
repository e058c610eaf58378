"""The trip table: one row per ride from its start, end and fare messages, and what is built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import trips as T
from rivulet.operators.ordered import RANGE_ROWS, in_ranges
from rivulet.operators.rides import parse_fares, parse_rides
from rivulet.plans.rides import PARSED_RIDES_CTE, fare_msgs, ride_msgs
from rivulet.session import run_folder

TRIPS_CTE = PARSED_RIDES_CTE + """
, last_message AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rideId ORDER BY isStart = 'END' DESC, "timestamp" DESC,
                                              partition DESC, "offset" DESC) AS rn
                 FROM rides WHERE rideId IS NOT NULL AND isStart IN ('START', 'END')) WHERE rn = 1)
, trips AS (
  SELECT rideId, isStart = 'END' AS finished, taxiId, driverId, startTime,
         CASE WHEN isStart = 'END' THEN endTime END AS endTime, startLon, startLat, endLon, endLat,
         coalesce(startLon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
                  AND endLon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
                  AND startLat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
                  AND endLat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE, false) AS in_box, passengerCnt
  FROM last_message)
"""

LEDGER_CTE = TRIPS_CTE + """
, paid AS (
  SELECT * FROM (SELECT t.rideId AS id, f.paymentType, f.tip, f.tolls, f.totalFare,
                        row_number() OVER (PARTITION BY t.rideId ORDER BY f."timestamp" DESC, f.partition DESC,
                                           f."offset" DESC) AS rn
                 FROM trips t JOIN fares f ON f.rideId = t.rideId AND f.startTime < t.endTime
                  AND t.endTime <= f.startTime + INTERVAL 2 HOURS) WHERE rn = 1)
, ledger AS (SELECT trips.*, paymentType, tip, tolls, totalFare FROM trips LEFT JOIN paid ON id = rideId)
"""

# One row per ride with its last qualifying fare.
TRIP_LEDGER_SQL = LEDGER_CTE + "SELECT * FROM ledger"

# Pick-ups and drop-offs of finished in-box rides per hour and hundredth-degree cell.
RIDE_DEMAND_MAP_SQL = TRIPS_CTE + """
, ends AS (
  SELECT startTime AS t, startLon AS lon, startLat AS lat, 1 AS up, 0 AS off FROM trips WHERE finished AND in_box
  UNION ALL
  SELECT endTime, endLon, endLat, 0, 1 FROM trips WHERE finished AND in_box)
SELECT to_timestamp(floor(epoch(t) / 3600) * 3600) AS hour_start, floor(100 * lon::DOUBLE)::INTEGER AS cell_lon,
       floor(100 * lat::DOUBLE)::INTEGER AS cell_lat, sum(up)::BIGINT AS pickups, sum(off)::BIGINT AS dropoffs
FROM ends WHERE t IS NOT NULL GROUP BY ALL
"""

# Rides of a driver between rests of eight hours.
DRIVER_SHIFTS_SQL = LEDGER_CTE + """
, work AS (SELECT *, max(endTime) OVER (PARTITION BY driverId ORDER BY startTime, rideId
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_at
           FROM ledger WHERE finished AND driverId IS NOT NULL AND startTime <= endTime)
, numbered AS (SELECT *, sum(coalesce(startTime >= free_at + INTERVAL 8 HOURS, true)::INT) OVER (
                 PARTITION BY driverId ORDER BY startTime, rideId ROWS UNBOUNDED PRECEDING) AS shift FROM work)
SELECT driverId, min(startTime) AS shift_start, max(endTime) AS shift_end, count(*)::BIGINT AS rides,
       sum(greatest(0, epoch(endTime) - epoch(greatest(startTime, free_at))))::BIGINT AS busy_seconds,
       sum(totalFare::DOUBLE) AS total_fare, sum(tip::DOUBLE) AS total_tip
FROM numbered GROUP BY driverId, shift
"""

# Duration and fare quantiles between cells of a twentieth of a degree.
ROUTE_QUOTES_SQL = LEDGER_CTE + """
, used AS (SELECT floor(20 * startLon::DOUBLE)::INTEGER AS from_lon, floor(20 * startLat::DOUBLE)::INTEGER AS from_lat,
                  floor(20 * endLon::DOUBLE)::INTEGER AS to_lon, floor(20 * endLat::DOUBLE)::INTEGER AS to_lat,
                  (epoch(endTime) - epoch(startTime))::BIGINT AS s, totalFare::DOUBLE - tip::DOUBLE AS fare
           FROM ledger WHERE finished AND in_box AND startTime <= endTime)
SELECT from_lon, from_lat, to_lon, to_lat, count(*)::BIGINT AS rides, quantile_disc(s, 0.5) AS median_seconds,
       quantile_disc(s, 0.9) AS p90_seconds, count(fare)::BIGINT AS fares, quantile_disc(fare, 0.5) AS median_fare,
       quantile_disc(fare, 0.9) AS p90_fare
FROM used GROUP BY ALL
"""

_POSITION = ("partition", "offset", "timestamp")


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.last_messages(parse_rides(ride_msgs(spark, data_dir), keep=_POSITION))


def _fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_fares(fare_msgs(spark, data_dir), keep=_POSITION)


def trip_ledger(spark: SparkSession, data_dir: str, unusable: str | None = None) -> DataFrame:
    """One row per ride, put together from its start, end and fare messages.

    Ride messages without a ride id or with another flag than START and END
    are written, as received, to the folder ``unusable`` (by default one below
    the checkpoint root).  The folder is replaced by a later run.
    """
    msgs = ride_msgs(spark, data_dir)
    unusable = unusable or f"{run_folder(spark, 'trip_ledger')}/unusable"
    T.unusable_messages(msgs).write.mode("overwrite").parquet(unusable)
    return T.with_fares(_trips(spark, data_dir), _fares(spark, data_dir))


def ride_demand_map(spark: SparkSession, data_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Pick-ups and drop-offs of finished rides in the city box per map cell and UTC
    hour: where and when taxis are wanted and where they come free."""
    return T.demand(_trips(spark, data_dir).filter(F.col("finished") & F.col("in_box")), cells_per_degree)


def driver_shifts(spark: SparkSession, data_dir: str, rest: str = "8 hours", range_rows: int = RANGE_ROWS) -> DataFrame:
    """Working shifts per driver with length, time under way and takings, to check rest
    times and compare earnings.

    A driver with a large share of all rides is cut into ranges of ``range_rows``.
    """
    work = T.timed(_trips(spark, data_dir)).filter("driverId IS NOT NULL").select(
        "rideId", "driverId", "startTime", "endTime")
    cut, split = in_ranges(work, ["driverId"], "startTime", range_rows)
    return T.shifts(T.with_fares(cut, _fares(spark, data_dir)), split, rest)


def route_quotes(spark: SparkSession, data_dir: str, cells_per_degree: int = 20) -> DataFrame:
    """What a trip from one area to another usually takes and costs, to quote arrival
    time and price before it starts."""
    trips = T.timed(_trips(spark, data_dir)).filter("in_box")
    return T.quotes(T.with_fares(trips, _fares(spark, data_dir)), cells_per_degree)


def ride_fare_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every finished ride in the city box should have cost, to bill rides whose
    fare is missing and to spot odd charges.  A ride's own fare has no influence."""
    trips = T.timed(_trips(spark, data_dir)).filter("in_box")
    return T.fare_estimates(T.with_fares(trips, _fares(spark, data_dir)))
