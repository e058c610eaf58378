"""Shifts over cut histories, fare estimates and stand forecasts: accuracy on real tables and what may not influence them."""

import datetime as dt
from collections import Counter

import numpy as np
import pandas as pd
from rivulet.operators import trips as T
from rivulet.plans import trips

TRIP = "rideId long, driverId long, startTime timestamp, endTime timestamp, totalFare float"


def test_shifts_do_not_depend_on_how_histories_are_cut(spark, odd_dir):
    whole = Counter(map(str, trips.driver_shifts(spark, odd_dir).collect()))
    assert whole == Counter(map(str, trips.driver_shifts(spark, odd_dir, range_rows=3).collect()))


def test_fare_estimates_are_close_and_ignore_the_own_fare(spark, sf0001, sf001, odd_dir):
    for folder in (sf0001, sf001, odd_dir):
        rows = trips.ride_fare_estimates(spark, folder).toPandas()
        assert rows.rideId.is_unique and np.isfinite(rows.expected_fare).all() and (rows.expected_fare >= 0).all()
        paid = rows.dropna(subset=["totalFare"])
        assert len(paid) >= 500 and len(paid) < len(rows)
        error = (paid.expected_fare - paid.totalFare).abs().median()
        assert error <= 0.5 * (paid.totalFare - paid.totalFare.median()).abs().median(), folder


def test_fare_estimates_of_odd_rides(spark):
    start = dt.datetime(2026, 3, 2)

    def estimates(*rides):  # Made-up rides: seconds and fare.
        rows = [(i, 1, start, start + dt.timedelta(seconds=s), fare) for i, (s, fare) in enumerate(rides)]
        return [r.expected_fare for r in T.fare_estimates(spark.createDataFrame(rows, TRIP)).orderBy("rideId").collect()]

    assert estimates((60, 5.0)) == [None]
    assert estimates((60, 5.0), (60, None)) == [None, 5.0]
    assert estimates((0, 5.0), (0, 7.0)) == [7.0, 5.0]
    for odd in (1.0, -3.0, float("nan"), float("inf"), 3e38):
        assert estimates((600, 20.0), (600, odd), (610, 22.0))[1] == estimates((600, 20.0), (600, 9.0), (610, 22.0))[1]
        assert all(np.isfinite(e) and e >= 0 for e in estimates((600, 20.0), (600, odd), (3000, 22.0)))
