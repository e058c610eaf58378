"""Queries whose exact rows depend on Spark's layout or serialisation,
checked by invariants and round trips on the real tables."""

import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from rivulet import jobs
from rivulet.plans import digits, keyed


def test_partition_row_counts_cover_the_table(spark, sf001):
    rows = digits.partition_row_counts(spark, sf001, partitions=4).collect()
    total = spark.read.parquet(os.path.join(sf001, "digit_pairs.parquet")).count()
    assert sum(r.rows for r in rows) == total
    assert len(rows) <= 4 and all(0 <= r.partition_id < 4 for r in rows)


@pytest.mark.parametrize("strategy", ["random", "round_robin", "by_key"])
def test_redistribute_rows_keeps_every_pair(spark, sf001, strategy):
    out = digits.redistribute_rows(spark, sf001, n=10, strategy=strategy)
    src = spark.read.parquet(os.path.join(sf001, "digit_pairs.parquet"))
    assert sorted(out.select("pair_id", "a", "b").collect()) == sorted(src.collect())
    stats = out.agg(F.min("partition_id"), F.max("partition_id")).first()
    assert stats[0] >= 0 and stats[1] <= 9
    if strategy == "by_key":
        assert out.groupBy("a").agg(F.countDistinct("partition_id").alias("n")) \
                  .filter("n > 1").count() == 0


def _array_or_empty(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return []
    return value if isinstance(value, list) else []


def test_batch_job_writes_its_output(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-job-"), "profile")
    jobs.main(["digit_profile", "--input", sf0001, "--output", out])
    row = duckdb.sql(f"SELECT n, total FROM '{out}/*.parquet'").fetchall()[0]
    src = duckdb.sql(f"SELECT count(*), sum(a) FROM '{sf0001}/digit_pairs.parquet'").fetchall()[0]
    assert row == src


def test_upsert_job_writes_new_versions_only(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-job-"), "kv")
    jobs.main(["keyed_table_upsert", "--input", sf0001, "--output", out])
    jobs.main(["keyed_table_upsert", "--input", sf0001, "--output", out])
    assert sorted(os.listdir(out)) == ["version=1", "version=2"]
    cols = 'uuid, "user", title, written_at, write_id'
    v1 = duckdb.sql(f"SELECT {cols} FROM '{out}/version=1/*.parquet' ORDER BY uuid").fetchall()
    v2 = duckdb.sql(f"SELECT {cols} FROM '{out}/version=2/*.parquet' ORDER BY uuid").fetchall()
    assert v1 == v2
    with pytest.raises(ValueError):
        jobs.main(["keyed_table_upsert", "--input", sf0001, "--output", sf0001 + "/kv"])


def test_stream_job_resumes_from_its_output_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-job-"), "rides")
    jobs.main(["finished_rides_per_driver", "--input", sf0001, "--output", out])
    jobs.main(["finished_rides_per_driver", "--input", sf0001, "--output", out])
    stream_dir = os.path.join(out, "stream")
    assert "_checkpoint" in os.listdir(stream_dir)
    batches = sorted(n for n in os.listdir(stream_dir) if n.startswith("batch_id="))
    latest = os.path.join(stream_dir, batches[-1])
    counted = duckdb.sql(f"SELECT sum(count) FROM '{latest}/*.parquet'").fetchall()[0][0]
    from rivulet.plans.rides import finished_rides_in_box
    assert counted == finished_rides_in_box(spark, sf0001).count()


@pytest.mark.parametrize("range_rows", [1, 1_000_000])
def test_history_counts_a_write_once(spark, tmp_path, range_rows):
    """Made-up writes: replays, a tie with the base table, and one write_id under two keys."""
    def store(table, *rows):
        df = spark.createDataFrame(rows, "uuid string, user string, title string, s long, write_id long")
        df.withColumn("written_at", F.timestamp_seconds("s")).drop("s").write.parquet(f"{tmp_path}/{table}.parquet")

    store("kv_base", ("a", "u", None, 10, 1), ("c", None, "t", 10, 0))
    store("kv_writes", *[("a", "v", "", 20, 2)] * 3, ("a", "w", "t", 10, 1), ("a", None, None, 20, 3), ("d", "u", "t", 5, 4), ("D", "u", "t", 5, 4))
    rows = keyed.keyed_table_history(spark, str(tmp_path), range_rows=range_rows).collect()
    seconds = [(r.uuid.lower(), r.version, r.user, int(r.written_at.timestamp()), r.replaced_at and int(r.replaced_at.timestamp())) for r in rows]
    assert sorted(seconds, key=lambda r: r[:2]) == [
        ("a", 1, "u", 10, 10), ("a", 2, "w", 10, 20), ("a", 3, "v", 20, 20), ("a", 4, None, 20, None),
        ("c", 1, None, 10, None), ("d", 1, "u", 5, None)]
