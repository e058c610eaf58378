"""Taxi ride and fare queries over the topic captures ``taxi_ride_msgs`` and
``taxi_fare_msgs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.columns import project
from rivulet.operators import rides as R
from rivulet.operators.ordered import previous_by_key
from rivulet.operators.windows import bound_lateness, running_count, windowed
from rivulet.sources.tables import read_table
from rivulet.sources.topics import read_topic
from rivulet.streaming.runner import appended_table, complete_table, every

_ENVELOPE = ["value", "partition", "offset", "timestamp"]

# Lenient typed parse of ride and fare messages (DuckDB).
PARSED_RIDES_CTE = """
WITH rm AS (SELECT partition, "offset", "timestamp", string_split(decode(value), ',') AS p
            FROM taxi_ride_msgs),
rides AS (
  SELECT partition, "offset", "timestamp",
    TRY_CAST(p[1] AS BIGINT) AS rideId, p[2] AS isStart,
    timezone('UTC', try_strptime(p[3], '%Y-%m-%d %H:%M:%S')) AS endTime,
    timezone('UTC', try_strptime(p[4], '%Y-%m-%d %H:%M:%S')) AS startTime,
    TRY_CAST(p[5] AS FLOAT) AS startLon, TRY_CAST(p[6] AS FLOAT) AS startLat,
    TRY_CAST(p[7] AS FLOAT) AS endLon, TRY_CAST(p[8] AS FLOAT) AS endLat,
    TRY_CAST(p[9] AS SMALLINT) AS passengerCnt, TRY_CAST(p[10] AS BIGINT) AS taxiId,
    TRY_CAST(p[11] AS BIGINT) AS driverId
  FROM rm),
fin AS (
  SELECT * FROM rides WHERE isStart = 'END'
    AND startLon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND endLon::DOUBLE BETWEEN -74.05::DOUBLE AND -73.7::DOUBLE
    AND startLat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE
    AND endLat::DOUBLE BETWEEN 40.5::DOUBLE AND 41.0::DOUBLE),
fm AS (SELECT partition, "offset", "timestamp", string_split(decode(value), ',') AS p
       FROM taxi_fare_msgs),
fares AS (
  SELECT partition, "offset", "timestamp",
    TRY_CAST(p[1] AS BIGINT) AS rideId, TRY_CAST(p[2] AS BIGINT) AS taxiId,
    TRY_CAST(p[3] AS BIGINT) AS driverId,
    timezone('UTC', try_strptime(p[4], '%Y-%m-%d %H:%M:%S')) AS startTime,
    p[5] AS paymentType, TRY_CAST(p[6] AS FLOAT) AS tip, TRY_CAST(p[7] AS FLOAT) AS tolls,
    TRY_CAST(p[8] AS FLOAT) AS totalFare
  FROM fm),
matches AS (
  SELECT f.rideId AS rideId_fares, f.startTime, f.totalFare, f.tip, r.rideId, r.endTime,
         r.driverId, r.taxiId, r.startLon, r.startLat, r.endLon, r.endLat
  FROM fares f JOIN fin r ON f.rideId = r.rideId
   AND r.endTime > f.startTime AND r.endTime <= f.startTime + INTERVAL 2 HOURS)
"""

# Every ride message with its typed fields.
PARSED_RIDES_SQL = PARSED_RIDES_CTE + """
SELECT partition, "offset", rideId, isStart, endTime, startTime, startLon, startLat, endLon,
       endLat, passengerCnt, taxiId, driverId FROM rides
"""

# Every fare message with its typed fields.
PARSED_FARES_SQL = PARSED_RIDES_CTE + """
SELECT partition, "offset", rideId, taxiId, driverId, startTime, paymentType, tip, tolls,
       totalFare FROM fares
"""

# Finished rides inside the city box.
FINISHED_RIDES_IN_BOX_SQL = PARSED_RIDES_CTE + """
SELECT partition, "offset", rideId, isStart, endTime, startTime, startLon, startLat, endLon,
       endLat, passengerCnt, taxiId, driverId FROM fin
"""

# Fares joined to finished rides ending within two hours after the fare's start.
RIDE_FARE_MATCHES_SQL = PARSED_RIDES_CTE + "SELECT * FROM matches"

# Finished in-box rides without a qualifying fare.
UNMATCHED_FINISHED_RIDES_SQL = PARSED_RIDES_CTE + """
SELECT r.partition, r."offset", r.rideId, r.endTime, r.driverId, r.taxiId FROM fin r
WHERE NOT EXISTS (SELECT 1 FROM fares f WHERE f.rideId = r.rideId
                  AND r.endTime > f.startTime AND r.endTime <= f.startTime + INTERVAL 2 HOURS)
"""

# Matches, fares and tips per driver.
DRIVER_FARE_TOTALS_SQL = PARSED_RIDES_CTE + """
SELECT driverId, count(*)::BIGINT AS matches, sum(totalFare::DOUBLE) AS total_fare,
       sum(tip::DOUBLE) AS total_tip FROM matches GROUP BY driverId
"""

# Tips as a share of matched fares per driver and UTC day of the fare's start, repeats once.
DRIVER_TIP_RATE_SQL = PARSED_RIDES_CTE + """
, once AS (SELECT DISTINCT * FROM matches WHERE tip IS NOT NULL AND totalFare IS NOT NULL)
SELECT driverId, startTime::DATE AS day, count(*)::BIGINT AS fares, sum(totalFare::DOUBLE) AS total_fare,
       sum(tip::DOUBLE) AS total_tip,
       sum(tip::DOUBLE) / nullif(sum(totalFare::DOUBLE), 0) AS tip_rate
FROM once GROUP BY driverId, startTime::DATE
"""

# Running count of finished in-box rides per driver.
FINISHED_RIDES_PER_DRIVER_SQL = PARSED_RIDES_CTE + """
SELECT driverId, count(*)::BIGINT AS count FROM fin GROUP BY driverId
"""

# The stream join yields exactly the batch matches when nothing arrives late.
RIDE_FARE_MATCH_STREAM_SQL = RIDE_FARE_MATCHES_SQL

# Finished in-box rides per driver and clock hour of ride end.
DRIVER_HOURLY_FINISHED_RIDES_SQL = PARSED_RIDES_CTE + """
SELECT driverId, to_timestamp(floor(epoch(endTime) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(endTime) / 3600) * 3600) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS rides
FROM fin WHERE endTime IS NOT NULL GROUP BY ALL
"""

# Finished in-box ride messages more than 30 minutes behind the arrival-order high mark.
LATE_RIDE_MESSAGES_SQL = PARSED_RIDES_CTE + """
, marked AS (SELECT partition, "offset", "timestamp", rideId, endTime,
                    max(endTime) OVER (ORDER BY "timestamp", partition, "offset"
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
             FROM fin WHERE endTime IS NOT NULL)
SELECT partition, "offset", "timestamp", rideId, endTime,
       (epoch_us(hi) - epoch_us(endTime)) // 1000000 AS lag_seconds
FROM marked WHERE epoch_us(hi) - epoch_us(endTime) > 1800 * 1000000
"""

_FIELDS_SQL = """
, {kind}_checked AS (
  SELECT partition, "offset", "timestamp", decode(value) AS value,
         string_split(decode(value), ',') AS p FROM {table})
SELECT partition, "offset", "timestamp", value, reason FROM (
  SELECT *, CASE WHEN value IS NULL OR len(p) < {n} THEN 'too_few_fields' {cases} END AS reason
  FROM {kind}_checked) WHERE reason IS NOT NULL
"""


def _reject_sql(kind: str, table: str, fields) -> str:
    cases = []
    for i, (name, typ) in enumerate(fields, start=1):
        piece = f"p[{i}]"
        if typ == "string":
            bad = f"{piece} = ''"
        elif typ == "timestamp":
            bad = f"{piece} = '' OR try_strptime({piece}, '%Y-%m-%d %H:%M:%S') IS NULL"
        else:
            bad = f"{piece} = '' OR TRY_CAST({piece} AS {typ}) IS NULL"
        cases.append(f"WHEN {bad} THEN 'bad_field:{name}'")
    return PARSED_RIDES_CTE + _FIELDS_SQL.format(kind=kind, table=table, n=len(fields),
                                                 cases=" ".join(cases))


# Ride messages that do not yield a complete record, with the first bad field.
RIDE_MESSAGE_REJECTS_SQL = _reject_sql("ride", "taxi_ride_msgs", [
    ("rideId", "BIGINT"), ("isStart", "string"), ("endTime", "timestamp"),
    ("startTime", "timestamp"), ("startLon", "FLOAT"), ("startLat", "FLOAT"),
    ("endLon", "FLOAT"), ("endLat", "FLOAT"), ("passengerCnt", "SMALLINT"),
    ("taxiId", "BIGINT"), ("driverId", "BIGINT")])

# Fare messages that do not yield a complete record, with the first bad field.
FARE_MESSAGE_REJECTS_SQL = _reject_sql("fare", "taxi_fare_msgs", [
    ("rideId", "BIGINT"), ("taxiId", "BIGINT"), ("driverId", "BIGINT"),
    ("startTime", "timestamp"), ("paymentType", "string"), ("tip", "FLOAT"),
    ("tolls", "FLOAT"), ("totalFare", "FLOAT")])


def ride_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_ride_msgs", _ENVELOPE)


def fare_msgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_fare_msgs", _ENVELOPE)


def parsed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride message decoded into typed columns, with its envelope position."""
    return R.parse_rides(ride_msgs(spark, data_dir))


def parsed_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fare message decoded into typed columns, with its envelope position."""
    return R.parse_fares(fare_msgs(spark, data_dir))


def ride_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride messages that do not give a complete record, with the reason."""
    return R.ride_rejects(ride_msgs(spark, data_dir))


def fare_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare messages that do not give a complete record, with the reason."""
    return R.fare_rejects(fare_msgs(spark, data_dir))


def finished_rides_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ride table: finished rides starting and ending in the city box."""
    return R.finished_in_box(parsed_rides(spark, data_dir))


def ride_fare_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fares joined to finished in-box rides ending within two hours after the fare's start."""
    return R.interval_join(parsed_fares(spark, data_dir), finished_rides_in_box(spark, data_dir))


def unmatched_finished_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished in-box rides with no qualifying fare."""
    rides = finished_rides_in_box(spark, data_dir)
    return R.unmatched_rides(rides, parsed_fares(spark, data_dir)).select(
        "partition", "offset", "rideId", "endTime", "driverId", "taxiId")


def driver_fare_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs, summed fares and tips per driver."""
    return R.driver_totals(ride_fare_matches(spark, data_dir))


def driver_tip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and UTC day of the fare's start: matched fares, their sums and the share of tips.

    Equal matches, which come from messages read or sent again, count once;
    matches without a tip or a total are left out of both sums.
    """
    matches = ride_fare_matches(spark, data_dir).filter("tip IS NOT NULL AND totalFare IS NOT NULL").distinct()
    day = F.date_from_unix_date(F.floor(F.unix_seconds("startTime") / 86400).cast("int")).alias("day")
    total, tip = F.sum(F.col("totalFare").cast("double")), F.sum(F.col("tip").cast("double"))
    return matches.groupBy("driverId", day).agg(
        F.count("*").alias("fares"), total.alias("total_fare"), tip.alias("total_tip"),
        F.try_divide(tip, total).alias("tip_rate"))


def driver_hourly_finished_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished in-box rides per driver per clock hour of ride end."""
    rides = finished_rides_in_box(spark, data_dir).filter(F.col("endTime").isNotNull())
    out = windowed(rides, "endTime", "1 hour", by=["driverId"],
                   aggs=[F.count(F.lit(1)).alias("rides")])
    return out.select("driverId", "window_start", "window_end", "rides")


def late_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished in-box ride messages arriving over 30 minutes behind the stream's high mark."""
    rides = R.finished_in_box(R.parse_rides(ride_msgs(spark, data_dir),
                                            keep=("partition", "offset", "timestamp")))
    late = R.late_messages(rides.select("partition", "offset", "timestamp", "rideId", "endTime"))
    return late.select("partition", "offset", "timestamp", "rideId", "endTime", "lag_seconds")


def finished_rides_per_driver(spark: SparkSession, data_dir: str,
                              topic: str = "taxirides", checkpoint: str | None = None,
                              output: str | None = None, interval: str | None = None,
                              **source) -> DataFrame:
    """Running count of finished in-box rides per driver, from the ride topic as a stream.

    Reads from the earliest offset and emits the complete table of counts
    at every trigger; the checkpoint lets a restart resume without losing
    or recounting rows.
    """
    msgs = read_topic(spark, topic=topic, capture_dir=data_dir, capture_table="taxi_ride_msgs", **source)
    rides = R.finished_in_box(R.parse_rides(msgs.select(*_ENVELOPE)))
    counts = running_count(rides, ["driverId"])
    return complete_table(spark, "finished_rides_per_driver", counts, checkpoint, output, every(interval))


def ride_fare_match_stream(spark: SparkSession, data_dir: str,
                           ride_topic: str = "taxirides", fare_topic: str = "taxifares",
                           lateness: str = "30 minutes", checkpoint: str | None = None,
                           output: str | None = None, interval: str | None = None, **source) -> DataFrame:
    """The ride/fare interval join over both topics as streams.

    Watermarks of ``lateness`` on the fare start and the ride end bound the
    join state: with the two-hour range condition Spark drops buffered rows
    that can no longer match.  Matches are appended once, as soon as found.
    """
    rides = R.finished_in_box(R.parse_rides(read_topic(
        spark, topic=ride_topic, capture_dir=data_dir, capture_table="taxi_ride_msgs",
        **source).select(*_ENVELOPE)))
    fares = R.parse_fares(read_topic(spark, topic=fare_topic, capture_dir=data_dir,
                                     capture_table="taxi_fare_msgs", **source).select(*_ENVELOPE))
    matches = R.interval_join(bound_lateness(fares, "startTime", lateness),
                              bound_lateness(rides, "endTime", lateness))
    return appended_table(spark, "ride_fare_match_stream", matches, checkpoint, output, every(interval))


# Duration statistics of finished in-box rides per driver.
RIDE_DURATION_PROFILE_SQL = PARSED_RIDES_CTE + """
, d AS (SELECT driverId, epoch(endTime) - epoch(startTime) AS s FROM fin
        WHERE endTime IS NOT NULL AND startTime IS NOT NULL)
SELECT driverId, count(*)::BIGINT AS rides, avg(s) AS mean_duration_s,
       stddev_pop(s) AS stdev_duration_s, max(s)::BIGINT AS max_duration_s
FROM d GROUP BY driverId
"""

# Fares, summed fares and tips per payment type and UTC day of the fare's start.
FARE_PAYMENT_MIX_SQL = PARSED_RIDES_CTE + """
SELECT paymentType, to_timestamp(floor(epoch(startTime) / 86400) * 86400) AS day_start, count(*)::BIGINT AS fares,
       sum(totalFare::DOUBLE) AS total_fare, sum(tip::DOUBLE) AS total_tip
FROM fares WHERE startTime IS NOT NULL GROUP BY ALL
"""


def ride_duration_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: finished in-box rides and their duration mean, population
    deviation and maximum in seconds, to spot implausible trips."""
    rides = finished_rides_in_box(spark, data_dir).filter(
        F.col("endTime").isNotNull() & F.col("startTime").isNotNull())
    seconds = (F.unix_seconds("endTime") - F.unix_seconds("startTime")).alias("s")
    return rides.select("driverId", seconds).groupBy("driverId").agg(
        F.count(F.lit(1)).alias("rides"), F.avg("s").alias("mean_duration_s"),
        F.stddev_pop("s").alias("stdev_duration_s"), F.max("s").alias("max_duration_s"))


def fare_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type (exact text, empty included) and UTC day of the fare's
    start: number of fares and summed fares and tips, for revenue reporting."""
    fares = parsed_fares(spark, data_dir).filter(F.col("startTime").isNotNull())
    out = windowed(fares, "startTime", "1 day", by=["paymentType"],
                   aggs=[F.count(F.lit(1)).alias("fares"),
                         F.sum(F.col("totalFare").cast("double")).alias("total_fare"),
                         F.sum(F.col("tip").cast("double")).alias("total_tip")])
    return out.select("paymentType", F.col("window_start").alias("day_start"), "fares",
                      "total_fare", "total_tip")


# Gap between a driver's ride start and the end of the driver's previous ride.
DRIVER_IDLE_GAPS_SQL = PARSED_RIDES_CTE + """
, r AS (SELECT DISTINCT driverId, rideId, startTime, endTime FROM fin
        WHERE driverId IS NOT NULL AND rideId IS NOT NULL AND startTime IS NOT NULL
          AND endTime IS NOT NULL)
, l AS (SELECT *, lag(rideId) OVER w AS previous_rideId, lag(endTime) OVER w AS previous_endTime
        FROM r WINDOW w AS (PARTITION BY driverId ORDER BY startTime, rideId, endTime))
SELECT driverId, rideId, startTime, previous_rideId, previous_endTime,
       (epoch(startTime) - epoch(previous_endTime))::BIGINT AS gap_seconds
FROM l WHERE previous_rideId IS NOT NULL
"""


def driver_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each finished in-box ride of a driver after the first, the seconds
    between its start and the end of the driver's previous ride (negative
    when rides overlap); repeated messages count once.

    A driver with a large share of all rides is split over time buckets by
    the lag operator, so no task holds that driver's whole history.
    """
    rides = finished_rides_in_box(spark, data_dir).filter(
        F.col("driverId").isNotNull() & F.col("rideId").isNotNull()
        & F.col("startTime").isNotNull() & F.col("endTime").isNotNull())
    distinct = rides.select("driverId", "rideId", "startTime", "endTime").dropDuplicates()
    marked = previous_by_key(distinct, ["driverId"], ["startTime", "rideId", "endTime"],
                             ["rideId", "endTime"], prefix="previous_")
    return marked.filter(F.col("previous_rideId").isNotNull()).select(
        "driverId", "rideId", "startTime", "previous_rideId", "previous_endTime",
        (F.unix_seconds("startTime") - F.unix_seconds("previous_endTime")).alias("gap_seconds"))


# Fares and finished in-box rides per driver and UTC day, split into matched and unmatched.
FARE_RECONCILIATION_SQL = PARSED_RIDES_CTE + """
, f AS (SELECT driverId, startTime AS t,
               EXISTS (SELECT 1 FROM fin r WHERE r.rideId = fares.rideId
                       AND r.endTime > fares.startTime
                       AND r.endTime <= fares.startTime + INTERVAL 2 HOURS) AS m
        FROM fares)
, r AS (SELECT driverId, endTime AS t,
               EXISTS (SELECT 1 FROM fares x WHERE x.rideId = fin.rideId
                       AND fin.endTime > x.startTime
                       AND fin.endTime <= x.startTime + INTERVAL 2 HOURS) AS m
        FROM fin)
, u AS (SELECT driverId, t, 1 AS fa, m::INT AS mf, 0 AS ri, 0 AS mr FROM f
        UNION ALL SELECT driverId, t, 0, 0, 1, m::INT FROM r)
SELECT driverId, to_timestamp(floor(epoch(t) / 86400) * 86400) AS day_start,
       sum(fa)::BIGINT AS fares, sum(mf)::BIGINT AS matched_fares,
       (sum(fa) - sum(mf))::BIGINT AS unmatched_fares,
       sum(ri)::BIGINT AS finished_rides, sum(mr)::BIGINT AS matched_rides,
       (sum(ri) - sum(mr))::BIGINT AS unmatched_rides
FROM u GROUP BY ALL
"""


def fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and UTC day, for billing checks: fares (by start day) and
    finished in-box rides (by end day), each with how many found a partner
    under the ride/fare interval match and how many did not."""
    out = R.reconcile(parsed_fares(spark, data_dir), finished_rides_in_box(spark, data_dir))
    return project(out, out.columns, {"period_start": "day_start", "rides": "finished_rides"})
