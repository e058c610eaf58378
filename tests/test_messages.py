"""Hand-worked cases for ride, fare, post and station messages.

All payloads below are made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rivulet.functions.delimited import typed
from rivulet.operators import rides as R
from rivulet.sources.tables import from_local

T0 = dt.datetime(2026, 3, 2, 10, 0, 0)


def envelope(spark, payloads, start=T0, step_s=1):
    rows = [(None if p is None else p.encode("utf-8"), 0, i, start + dt.timedelta(seconds=i * step_s))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long, timestamp timestamp")


def ride(ride_id, end, start="2026-03-02 09:00:00", flag="END", lon="-73.9", lat="40.7",
         driver="7"):
    return f"{ride_id},{flag},{end},{start},{lon},{lat},{lon},{lat},1,100,{driver}"


def test_parse_rides_is_lenient(spark):
    msgs = envelope(spark, [ride(1, "2026-03-02 10:00:00"), "2,END,2026-03-02 10:00:00,x,1",
                            ride(3, "2026-03-02 10:00:00", driver="x"), None,
                            ride(4, "2026-03-02 10:00:00") + ",extra,fields"])
    rows = {r.offset: r for r in R.parse_rides(msgs).collect()}
    assert rows[0].rideId == 1 and rows[0].endTime == dt.datetime(2026, 3, 2, 10)
    assert rows[0].startLon == pytest.approx(-73.9, rel=1e-6)
    assert rows[1].startTime is None and rows[1].startLon == 1.0 and rows[1].startLat is None
    assert rows[1].driverId is None
    assert rows[2].driverId is None and rows[2].taxiId == 100
    assert all(getattr(rows[3], c) is None for c in R.RIDE_COLUMNS)
    assert rows[4].driverId == 7
    reasons = {r.offset: r.reason for r in R.ride_rejects(msgs).collect()}
    assert reasons == {1: "too_few_fields", 2: "bad_field:driverId", 3: "too_few_fields"}


def test_fare_rejects_name_first_bad_field(spark):
    msgs = envelope(spark, ["1,2,3,2026-03-02 10:00:00,,x,0,5",
                            "1,2,3,2026-03-02 10:00:00,CARD,x,0,5",
                            "1,2,3,2026-03-02 10:00:00,CARD,1.5,0,5"])
    reasons = {r.offset: r.reason for r in R.fare_rejects(msgs).collect()}
    assert reasons == {0: "bad_field:paymentType", 1: "bad_field:tip"}


def test_bounding_box_uses_float_widening(spark):
    msgs = envelope(spark, [
        ride(1, "2026-03-02 10:00:00", lon="-74.05"), ride(2, "2026-03-02 10:00:00", lon="-73.7"),
        ride(3, "2026-03-02 10:00:00", lat="40.5"), ride(4, "2026-03-02 10:00:00", lat="41.0"),
        ride(5, "2026-03-02 10:00:00", lon="0", lat="0"), ride(6, "2026-03-02 10:00:00", lon=""),
        ride(7, "2026-03-02 10:00:00", flag="START"), ride(8, "2026-03-02 10:00:00", flag="end")])
    kept = sorted(r.rideId for r in R.finished_in_box(R.parse_rides(msgs)).collect())
    assert kept == [3, 4]


def test_interval_join_bounds(spark):
    rides = envelope(spark, [ride(1, "2026-03-02 09:00:00"), ride(2, "2026-03-02 09:00:01"),
                             ride(3, "2026-03-02 11:00:00"), ride(4, "2026-03-02 11:00:01"),
                             ride(5, "2026-03-02 10:00:00")])
    fares = envelope(spark, [f"{i},100,7,2026-03-02 09:00:00,CARD,1,0,10" for i in (1, 2, 3, 4)]
                     + ["2,100,7,2026-03-02 09:00:00,CARD,1,0,10"])
    r = R.finished_in_box(R.parse_rides(rides))
    f = R.parse_fares(fares)
    matched = sorted(x.rideId for x in R.interval_join(f, r).collect())
    assert matched == [2, 2, 3]
    unmatched = sorted(x.rideId for x in R.unmatched_rides(r, f).collect())
    assert unmatched == [1, 4, 5]
    totals = R.driver_totals(R.interval_join(f, r)).first()
    assert (totals.driverId, totals.matches, totals.total_fare) == (7, 3, 30.0)


def test_reconcile_counts_each_side(spark):
    # Ride 1 ends exactly two hours after its fare starts (matched), ride 2
    # ends at the fare's start (not matched), ride 3 has two fares, one of
    # them too early, and is repeated; ride 4 has no fare; fare 5 has no
    # ride and a NULL start; fare 6 belongs to another driver and day.
    rides = envelope(spark, [ride(1, "2026-03-02 11:00:00"), ride(2, "2026-03-02 09:00:00"),
                             ride(3, "2026-03-02 10:00:00"), ride(3, "2026-03-02 10:00:00"),
                             ride(4, "2026-03-02 23:59:59")])
    fares = envelope(spark, ["1,100,7,2026-03-02 09:00:00,CARD,1,0,10",
                             "2,100,7,2026-03-02 09:00:00,CARD,1,0,10",
                             "3,100,7,2026-03-02 09:30:00,CARD,1,0,10",
                             "3,100,7,2026-03-02 07:00:00,CARD,1,0,10",
                             "5,100,7,,CARD,1,0,10",
                             "6,100,8,2026-03-01 23:00:00,CASH,0,0,5"])
    out = R.reconcile(R.parse_fares(fares), R.finished_in_box(R.parse_rides(rides)))
    got = {(r.driverId, r.period_start): tuple(r)[2:] for r in out.collect()}
    assert got == {
        (7, dt.datetime(2026, 3, 2)): (4, 2, 2, 5, 3, 2),
        (7, None): (1, 0, 1, 0, 0, 0),
        (8, dt.datetime(2026, 3, 1)): (1, 0, 1, 0, 0, 0),
    }


def test_late_messages_use_arrival_order(spark):
    msgs = envelope(spark, [ride(1, "2026-03-02 10:00:00"), ride(2, "2026-03-02 11:00:00"),
                            ride(3, "2026-03-02 10:29:59"), ride(4, "2026-03-02 10:29:00"),
                            ride(5, "2026-03-02 12:00:00")])
    rides = R.finished_in_box(R.parse_rides(msgs, keep=("partition", "offset", "timestamp")))
    late = {r.rideId: r.lag_seconds for r in R.late_messages(rides).collect()}
    assert late == {3: 1801, 4: 1860}


def post(text, tags, key="hashtag"):
    body = {"id": "1", "text": text}
    if tags is not None:
        body[key] = tags
    return json.dumps(body)


def reading(contract, number, stands, address="addr"):
    return json.dumps({"contract_name": contract, "number": number,
                       "available_bike_stands": stands, "address": address})


STATION_CASE = [("A", 1, 10), ("A", 1, 10), ("B", 1, 4), ("A", 1, 13), ("A", 1, 11), ("B", 1, 4)]


def test_number_texts(spark):
    texts = [" 7", "7.5", "-1e2", "NaN", "0x1p3", "1.5d", "2F", "7 8", ""]
    df = from_local(spark, [(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.orderBy("i").select(typed(F.col("t"), "float"), typed(F.col("t"), "long")).collect()
    assert [str(r[0]) for r in got] == ["7.0", "7.5", "-100.0", "nan", *["None"] * 5]
    assert [r[1] for r in got] == [7, *[None] * 8]
