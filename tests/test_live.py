"""Streams that run until stopped, the message archive over restarts, and what a small batch writes."""

import os
import threading
import time

from pyspark.sql import functions as F

from rivulet.plans import archive, keyed, lines
from rivulet.sources.tables import read_table
from rivulet.streaming.archive import COLUMNS, MESSAGE, archive_stream, read_archive
from tests.test_plans import plan


def _land(df, folder, table):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def _wait(done, seconds=90):
    deadline = time.time() + seconds
    while not done():
        assert time.time() < deadline
        time.sleep(0.2)


def test_stream_runs_until_stopped(spark, tmp_path):
    def errors(*seconds):  # Made-up log lines at these seconds.
        rows = [(9999, 1772409600 + s, f"ERROR x{s} seen") for s in seconds]
        df = spark.createDataFrame(rows, "port int, s long, line string")
        _land(df.select("port", F.timestamp_seconds("s").alias("ts"), "line"), tmp_path, "socket_lines")

    def incidents(**kwargs):
        got = lines.error_incidents(spark, str(tmp_path), output=str(tmp_path / "out"), **kwargs)
        return sorted((int(r.first_error.timestamp()) % 100, r.error_lines) for r in got.collect())

    errors(0, 9, 19)
    result = []
    run = threading.Thread(target=lambda: result.append(incidents(interval="1 second")))
    run.start()
    _wait(lambda: os.path.exists(tmp_path / "out" / "batch_id=0" / "_SUCCESS"))
    errors(40)
    _wait(lambda: os.path.exists(tmp_path / "out" / "batch_id=1" / "_SUCCESS"))
    spark.streams.active[0].stop()
    run.join(60)
    assert result == [[(0, 2), (19, 1), (40, 1)]]
    errors(49, 12)  # Both arrive while the stream is stopped; the second joins two incidents.
    assert incidents() == [(0, 4), (40, 2)]


def test_archive_holds_each_message_once(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("rivulet.streaming.archive.BLOCK_OFFSETS", 100)
    tables = {name: read_table(spark, odd_dir, name) for name in archive.CAPTURES}
    want = None
    for keep in (F.col("offset") % 3 != 0, F.col("offset") % 2 == 0, F.lit(True)):
        for name, df in tables.items():
            _land(df.filter(keep), tmp_path, name)
        got = archive.topic_archive(spark, str(tmp_path), output=str(tmp_path / "out"))
        assert got.count() == got.select(*MESSAGE).distinct().count()
        want = got
    for df in tables.values():
        topic = df.select("topic").first()[0]
        same = df.select(*COLUMNS).distinct().exceptAll(want.filter(F.col("topic") == topic))
        assert same.count() == 0


def test_archive_reads_no_more_than_a_batch_needs(spark, sf0001, tmp_path, monkeypatch):
    posts, plans = read_table(spark, sf0001, "post_msgs"), []
    write = type(posts).write
    monkeypatch.setattr(type(posts), "write", property(lambda df: plans.append(plan(df)) or write.fget(df)))

    def run(messages, checkpoint, handler, trigger):
        handler(messages.filter("offset < 50"), 0)
        handler(messages.filter("offset >= 40"), 1)

    monkeypatch.setattr("rivulet.streaming.archive.run_to_end", run)
    archive_stream(posts, str(tmp_path), "unused")
    first, second = plans
    assert "InMemoryRelation" not in first and first.count("FileScan") == 1
    # Archived offsets below those of the batch are skipped by the scan.
    assert "GreaterThanOrEqual(offset,40)" in second
    assert read_archive(spark, str(tmp_path)).count() == posts.select(*MESSAGE).distinct().count()


def test_archive_keeps_odd_messages(spark, tmp_path, monkeypatch):
    """Made-up messages: copies, NULL and empty values, and places that are not known."""
    monkeypatch.setattr("rivulet.plans.archive.CAPTURES", ("post_msgs",))
    schema = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"

    def archived(*rows):
        df = spark.createDataFrame([(*place, None, 0, None, value) for *place, value in rows], schema)
        _land(df, tmp_path, "post_msgs")
        got = archive.topic_archive(spark, str(tmp_path), output=str(tmp_path / "out")).collect()
        return sorted(((r.topic, r.partition, r.offset, r.value and bytes(r.value)) for r in got), key=str)

    one, empty, none, lost = ("a", 0, 1, b"x"), ("a", 0, 2, b""), ("a", 1, 1, None), ("a", 0, None, b"y")
    assert archived(*[one] * 50, empty, none, none, lost, lost) == sorted([one, empty, none, lost], key=str)
    # Read again in a later batch, a message without an offset can't be told from a new one.
    late = ("a", 0, 0, b"x")
    assert archived(one, late, late, none, lost, lost) == sorted([one, late, empty, none, lost, lost], key=str)
    assert len(archived()) == 6


def test_keyed_stream_rewrites_only_touched_buckets(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr("rivulet.streaming.upsert.LEAST_BUCKETS", 64)
    read_table(spark, sf0001, "kv_base").write.parquet(f"{tmp_path}/kv_base.parquet")
    writes, root = read_table(spark, sf0001, "kv_writes"), tmp_path / "table"
    few = writes.select("uuid").distinct().orderBy("uuid").limit(2)
    parts = [writes.filter(F.col("write_id") % 2 == 0), writes.join(few, "uuid", "left_semi").select(*writes.columns),
             writes.limit(0), writes.filter(F.col("write_id") % 2 == 1)]
    for part in parts:
        _land(part, tmp_path, "kv_writes")
        table = keyed.keyed_table_upsert_stream(spark, str(tmp_path), str(root))
        merged = keyed.keyed_table_upsert(spark, str(tmp_path))
        assert sorted(map(str, table.collect())) == sorted(map(str, merged.collect()))
    rewritten = [len([f for f in os.listdir(root / "buckets" / f"batch_id={n}") if f.startswith("_bucket=")]) for n in (-1, 0, 1)]
    assert min(rewritten[:2]) > 30 and rewritten[2] <= 2


def test_old_whole_tables_of_a_run_are_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("rivulet.sources.tables.FILES_PER_TRIGGER", 1)

    def count(*numbers):  # Made-up lines, one file and so one micro-batch each.
        for n in numbers:
            _land(spark.createDataFrame([(9999, n, "a b")], "port int, s long, line string")
                  .select("port", F.timestamp_seconds("s").alias("ts"), "line"), tmp_path, "socket_lines")
        got = lines.running_word_counts(spark, str(tmp_path), output=str(tmp_path / "out"))
        return {r["word"]: r["count"] for r in got.collect()}

    def kept():
        return sorted(int(f[9:]) for f in os.listdir(tmp_path / "out") if f.startswith("batch_id="))

    assert count(*range(8)) == {"a": 8, "b": 8}
    assert kept() == [3, 4, 5, 6, 7]
    assert count(8) == {"a": 9, "b": 9}
    assert kept() == [3, 4, 5, 6, 7, 8]  # What an earlier run wrote stays.
