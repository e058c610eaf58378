"""Caller-function extension points agree with their native counterparts."""

import operator

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from rivulet.functions.text import tokenize
from rivulet.operators import custom as X
from rivulet.plans.custom import custom_fold_by_key
from rivulet.sources.tables import read_table


@pytest.fixture
def words(spark):
    return spark.createDataFrame([("a b",), ("",), (None,), ("xyz  q",)], "line string")


def test_map_scalar_matches_length(words):
    got = X.map_scalar(words, "line", len, IntegerType(), out="n")
    rows = got.select("n", F.length("line").alias("native")).collect()
    assert all(r.n == r.native for r in rows)


def test_map_scalar_vectorized(words):
    got = X.map_scalar(words, "line", lambda s: s.str.len(), LongType(), out="n", vectorized=True)
    assert sorted((r.n for r in got.collect()), key=lambda v: (v is None, v)) == [0, 3, 6, None]


def test_flat_map_matches_tokenize(words):
    fm = X.flat_map(words, "line", lambda s: [p for p in s.split(" ") if p], StringType(),
                    out="word")
    native = tokenize(words, "line")
    assert sorted(r.word for r in fm.collect()) == sorted(r.word for r in native.collect())


def test_fold_by_key_matches_sum(spark):
    df = spark.range(0, 1000, 1, 7).select((F.col("id") % 5).alias("k"), F.col("id").alias("v"))
    folded = {r.k: r.folded for r in X.fold_by_key(df, ["k"], "v", operator.add, 0,
                                                     LongType()).collect()}
    native = {r.k: r.s for r in df.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    assert folded == native
    total = X.fold_by_key(df, [], "v", operator.add, 0, LongType()).first().folded
    assert total == sum(range(1000))
    biggest = X.fold_by_key(df, ["k"], "v", max, -1, LongType())
    assert {r.k: r.folded for r in biggest.collect()} == {k: 995 + k for k in range(5)}


def test_fold_by_key_per_window(spark):
    df = spark.createDataFrame([("2026-03-02 00:00:01", 1), ("2026-03-02 00:00:09", 2),
                                ("2026-03-02 00:00:11", 5)], "t string, v long")
    df = df.select(F.window(F.col("t").cast("timestamp"), "10 seconds").start.alias("w"), "v")
    got = sorted((r.w.second, r.folded) for r in
                 X.fold_by_key(df, ["w"], "v", operator.add, 0, LongType()).collect())
    assert got == [(0, 3), (10, 5)]


def test_fold_query_takes_windows_with_and_without_keys(spark, sf0001):
    pairs = read_table(spark, sf0001, "digit_pairs").withColumn("first_id", F.floor(F.col("pair_id") / 50) * 50)
    for keys in ([], ["a"]):
        got = custom_fold_by_key(spark, sf0001, keys=keys, window=50)
        want = pairs.groupBy(*keys, "first_id").agg(F.sum("b"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
