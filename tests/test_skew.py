"""A key holding a third of all rows: results stay exact and the key's
history is split over many (key, bucket) groups.  The rows are made up."""

import datetime as dt
import random

import pandas as pd
from pyspark.sql import functions as F
from rivulet.operators.keyed import upsert_by_key
from rivulet.operators.rides import interval_join, reconcile


def _rows(n: int = 9000, seed: int = 7):
    rnd = random.Random(seed)
    start = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(200)}"
        ts = start + dt.timedelta(seconds=rnd.randrange(6 * 3600))
        rows.append((key, ts, rnd.randrange(3), i, rnd.randrange(5)))
    return rows


def test_hot_key_upsert_keeps_the_latest_write(spark):
    writes = [(f"w{i}", "hot", f"t{i}", i) for i in range(3000)] + \
             [(f"x{i}", f"k{i}", "t", i) for i in range(100)]
    changes = spark.createDataFrame(writes, "wid string, uuid string, title string, at long")
    base = spark.createDataFrame([("b0", "hot", "old", -1)], changes.schema)
    got = {r.uuid: r.title for r in upsert_by_key(base, changes, ["uuid"], ["at"]).collect()}
    assert got["hot"] == "t2999" and len(got) == 101


def test_hot_driver_and_ride_reconcile_exactly(spark):
    rnd = random.Random(11)
    start = dt.datetime(2026, 3, 2)

    def row(i):
        ride_id = 0 if i % 3 == 0 else rnd.randrange(400)
        driver = 1 if i % 3 == 1 else rnd.randrange(50)
        return ride_id, start + dt.timedelta(minutes=rnd.randrange(3 * 24 * 60)), driver

    fares = [row(i) for i in range(1500)]
    rides = [row(i) for i in range(1500)]
    f = spark.createDataFrame(fares, "rideId long, startTime timestamp, driverId long")
    r = spark.createDataFrame(rides, "rideId long, endTime timestamp, driverId long")

    def matched(ride_id, s=None, e=None):
        if e is None:
            return any(k == ride_id and s < t <= s + dt.timedelta(hours=2) for k, t, _ in rides)
        return any(k == ride_id and s < e <= s + dt.timedelta(hours=2) for k, s, _ in fares)

    want = {}
    for k, s, d in fares:
        c = want.setdefault((d, dt.datetime(s.year, s.month, s.day)), [0, 0, 0, 0])
        c[0] += 1
        c[1] += matched(k, s=s)
    for k, e, d in rides:
        c = want.setdefault((d, dt.datetime(e.year, e.month, e.day)), [0, 0, 0, 0])
        c[2] += 1
        c[3] += matched(k, e=e)

    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = reconcile(f, r)
        got = {(x.driverId, x.period_start): [x.fares, x.matched_fares, x.rides, x.matched_rides]
               for x in out.collect()}
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert got == want
    assert sum(c[1] for c in want.values()) > 0 and sum(c[3] for c in want.values()) > 0
    assert "BroadcastHashJoin" not in plan


def test_hot_ride_id_joins_stretch_by_stretch(spark):
    """A third of all made-up messages share one ride id."""
    rnd, start = random.Random(5), dt.datetime(2026, 3, 2)

    def side(n):
        return [(0 if i % 3 == 0 else rnd.randrange(300), start + dt.timedelta(minutes=rnd.randrange(4 * 24 * 60)), i)
                for i in range(n)]

    fares, rides = side(900), side(900)
    f = spark.createDataFrame(fares, "rideId long, startTime timestamp, tip long").withColumn("totalFare", F.lit(1.0))
    r = spark.createDataFrame(rides, "rideId long, endTime timestamp, driverId long").select(
        "*", *[F.lit(1).alias(c) for c in ("taxiId", "startLon", "startLat", "endLon", "endLat")])
    hours = dt.timedelta(hours=2)
    want = sorted((t, d) for k, s, t in fares for q, e, d in rides if k == q and s < e <= s + hours)
    assert sorted((x.tip, x.driverId) for x in interval_join(f, r).collect()) == want and len(want) > 1000
