"""Streams over several micro-batches equal their batch answers.

Inputs are split into files that a file stream reads one per micro-batch,
in arrival order, so state crosses batch boundaries, late rows arrive
after newer ones, and restarts resume from checkpoints.
"""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rivulet.operators import keyed as K
from rivulet.operators import lines as L
from rivulet.plans import keyed, lines as line_plans, rides
from tests.compare import duck, rows_of_duck, rows_of_spark


def split_table(src: str, dest_dir: str, name: str, batch_of, batches: int) -> None:
    """Write ``src`` as ``dest_dir/name.parquet/part-k.parquet`` in arrival order."""
    table = pq.read_table(src)
    assignment = batch_of(table)
    folder = os.path.join(dest_dir, f"{name}.parquet")
    os.makedirs(folder)
    for k in range(batches):
        part = table.filter(pc.equal(assignment, k))
        path = os.path.join(folder, f"part-{k:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))


def by_arrival(batches: int):
    """Batch index from each message's arrival time: the newest message time
    seen so far in its partition (offsets are arrival order per partition)."""
    def assign(table: pa.Table):
        df = table.select(["partition", "offset", "timestamp"]).to_pandas()
        df = df.sort_values(["partition", "offset"])
        df["arrival"] = df.groupby("partition")["timestamp"].cummax()
        ranks = df["arrival"].rank(method="first", pct=True)
        df["batch"] = ((ranks * batches).clip(upper=batches - 0.5)).astype(int)
        return pa.array(df.sort_index()["batch"].to_numpy())
    return assign


def by_time(batches: int):
    """Batch index from the order (timestamp, partition, offset)."""
    def assign(table: pa.Table):
        df = table.select(["partition", "offset", "timestamp"]).to_pandas()
        order = df.sort_values(["timestamp", "partition", "offset"], kind="stable").index
        batch = pd.Series(0, index=df.index)
        batch.loc[order] = (np.arange(len(order)) * batches) // max(len(order), 1)
        return pa.array(batch.to_numpy())
    return assign


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="run-streams-")


def test_keyed_upsert_stream_batches_and_replay(spark, sf001, scratch):
    def thirds(table):
        ids = table.column("write_id").to_pandas()
        return pa.array((ids.rank(method="first") % 3).astype(int).to_numpy())
    split_table(os.path.join(sf001, "kv_writes.parquet"), scratch, "kv_writes", thirds, 3)
    pq.write_table(pq.read_table(os.path.join(sf001, "kv_base.parquet")),
                   os.path.join(scratch, "kv_base.parquet"))
    root, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    first = keyed.keyed_table_upsert_stream(spark, scratch, root, ckpt, max_files_per_trigger=1)
    expected = Counter(rows_of_spark(keyed.keyed_table_upsert(spark, scratch)))
    assert Counter(rows_of_spark(first)) == expected
    # Replay the first file of writes as a new file: the table must not change.
    folder = os.path.join(scratch, "kv_writes.parquet")
    pq.write_table(pq.read_table(os.path.join(folder, "part-0000.parquet")),
                   os.path.join(folder, "part-0003.parquet"))
    again = keyed.keyed_table_upsert_stream(spark, scratch, root, ckpt, max_files_per_trigger=1)
    assert Counter(rows_of_spark(again)) == expected


def test_upsert_tie_rules(spark):
    base = spark.createDataFrame([("k1", "u0", "t0", 5), ("k2", "u0", "t0", 5)],
                                 "uuid string, user string, title string, w long")
    writes = spark.createDataFrame([("k1", "u1", "a", 1), ("k2", "u2", "b", 5),
                                    ("k3", "u3", None, 9), ("k3", "u3", None, 9)],
                                   "uuid string, user string, title string, w long")
    got = {r.uuid: (r.user, r.title) for r in K.upsert_by_key(base, writes, ["uuid"], ["w"]).collect()}
    assert got == {"k1": ("u0", "t0"), "k2": ("u2", "b"), "k3": ("u3", None)}


def test_running_totals_survive_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    schema = "ts timestamp, line string"
    batches = [[("2026-03-02 00:00:01", "a b"), ("2026-03-02 00:00:02", "b")],
               [("2026-03-02 00:00:03", "a  c")],
               [("2026-03-02 00:00:04", ""), ("2026-03-02 00:00:05", "c c")]]
    result = None
    for rows in batches:
        df = spark.createDataFrame(rows, "t string, line string").select(
            F.col("t").cast("timestamp").alias("ts"), "line")
        df.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        result = line_plans.running_word_totals(spark, stream, ckpt, out)
    got = {r.word: r["count"] for r in result.collect()}
    assert got == {"a": 2, "b": 2, "c": 3, "": 2}


def test_sliding_window_case(spark):
    def at(s):
        return f"2026-03-02 00:00:{s:02d}"
    log = spark.createDataFrame([(at(1), "ERROR x"), (at(3), "ERROR myERROR error"),
                                 (at(15), "ok")], "t string, line string")
    log = log.select(F.col("t").cast("timestamp").alias("ts"), "line")
    nums = spark.createDataFrame([(at(1), "5"), (at(3), "-2"), (at(15), "7")],
                                 "t string, line string").select(
        F.col("t").cast("timestamp").alias("ts"), "line")

    def by_end(df, col):
        return {r.window_end.second if r.window_end.minute == 0 else 60 + r.window_end.second:
                r[col] for r in df.collect()}

    assert by_end(L.sliding_line_counts(log), "count") == {
        2: 1, 4: 2, 6: 2, 8: 2, 10: 2, 12: 1, 16: 1, 18: 1, 20: 1, 22: 1, 24: 1}
    assert by_end(L.sliding_number_sums(nums), "total") == {
        2: 5, 4: 3, 6: 3, 8: 3, 10: 3, 12: -2, 16: 7, 18: 7, 20: 7, 22: 7, 24: 7}
    tokens = L.sliding_token_counts(log)
    assert by_end(tokens.filter("word = 'ERROR'"), "count") == {
        2: 1, 4: 2, 6: 2, 8: 2, 10: 2, 12: 1}
    assert by_end(tokens.filter("word = 'myERROR'"), "count") == {4: 1, 6: 1, 8: 1, 10: 1, 12: 1}
    dense = by_end(L.dense_line_counts(log), "count")
    assert dense[14] == 0 and len(dense) == 12
    dense_tok = L.dense_token_counts(log)
    my = by_end(dense_tok.filter("word = 'myERROR'"), "count")
    assert min(my) == 4 and max(my) == 24 and my[14] == 0 and my[24] == 0


def test_ride_fare_stream_misses_only_late_matches(spark, sf001, scratch):
    split_table(os.path.join(sf001, "taxi_ride_msgs.parquet"), scratch, "taxi_ride_msgs",
                by_time(3), 3)
    split_table(os.path.join(sf001, "taxi_fare_msgs.parquet"), scratch, "taxi_fare_msgs",
                by_time(3), 3)
    streamed = Counter(rows_of_spark(rides.ride_fare_match_stream(
        spark, scratch, max_files_per_trigger=1)))
    expected = Counter(rows_of_spark(rides.ride_fare_matches(spark, scratch)))
    assert not (streamed - expected)
    missing = expected - streamed
    # A match may be missing only if its fare or its ride arrived more than
    # 30 minutes behind the largest event time already seen on its side.
    con = duck(scratch)
    late_fares = {(r[0], r[1]) for r in rows_of_duck(con, rides.PARSED_RIDES_CTE + """
        , f AS (SELECT rideId, startTime, max(startTime) OVER (ORDER BY "timestamp", partition,
                  "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM fares)
        SELECT rideId, startTime FROM f WHERE startTime < hi - INTERVAL 30 MINUTE""")}
    late_rides = {(r[0], r[1]) for r in rows_of_duck(con, rides.PARSED_RIDES_CTE + """
        , r AS (SELECT rideId, endTime, max(endTime) OVER (ORDER BY "timestamp", partition,
                  "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM fin)
        SELECT rideId, endTime FROM r WHERE endTime < hi - INTERVAL 30 MINUTE""")}
    for m in missing:
        assert (m[0], m[1]) in late_fares or (m[4], m[5]) in late_rides, m
    assert sum(streamed.values()) >= 0.9 * sum(expected.values())


def test_bounded_lateness_appends_closed_windows(spark, scratch):
    # Made-up lines: three bursts, the last far enough ahead to close the others.
    folder = os.path.join(scratch, "socket_lines.parquet")
    rows = [(9999, "2026-03-02 00:00:01", "a"), (9999, "2026-03-02 00:00:03", "b"),
            (9999, "2026-03-02 00:01:00", "c"), (9999, "2026-03-02 01:00:00", "d")]
    df = spark.createDataFrame(rows, "port int, t string, line string").select(
        "port", F.col("t").cast("timestamp").alias("ts"), "line")
    df.coalesce(1).write.parquet(folder)
    bounded = line_plans.sliding_line_counts(spark, scratch, lateness="10 seconds")
    exact = L.sliding_line_counts(df.select("ts", "line"))
    closed = exact.filter(F.col("window_end") <= F.lit("2026-03-02 00:59:50").cast("timestamp"))
    assert Counter(rows_of_spark(bounded)) == Counter(rows_of_spark(closed))


def _station_file(folder, k, rows):
    """Write made-up station readings as envelope rows, one file per batch."""
    def msg(stands):
        return json.dumps({"contract_name": "A", "number": 1, "address": "addr",
                           "available_bike_stands": stands}).encode("utf-8")
    table = pa.table({
        "key": pa.array([None] * len(rows), pa.binary()),
        "value": pa.array([msg(s) for _, _, s in rows], pa.binary()),
        "topic": pa.array(["station-readings"] * len(rows)),
        "partition": pa.array([0] * len(rows), pa.int32()),
        "offset": pa.array([off for off, _, _ in rows], pa.int64()),
        "timestamp": pa.array([dt.datetime(2026, 3, 2, 10, minute) for _, minute, _ in rows],
                              pa.timestamp("us", tz="UTC")),
        "timestampType": pa.array([0] * len(rows), pa.int32()),
    })
    path = os.path.join(folder, f"part-{k:04d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + k * 10, 1_700_000_000 + k * 10))
