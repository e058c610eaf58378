"""Streams called again with only a checkpoint or only an output, exact values for callers' functions, strict JSON."""

import datetime as dt
import json
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql.types import LongType
from rivulet.operators import custom as C
from rivulet.plans import  lines, rides
from rivulet.sources import tables


def test_backlog_is_read_in_steps(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FILES_PER_TRIGGER", 1)
    tables.read_table(spark, sf0001, "socket_lines").repartition(3).write.parquet(f"{tmp_path}/socket_lines.parquet")
    counted = lines.running_word_counts(spark, str(tmp_path), output=str(tmp_path / "out"))
    assert sum(p.startswith("batch_id=") for p in os.listdir(tmp_path / "out")) >= 3
    assert Counter(map(tuple, counted.collect())) == Counter(map(tuple, lines.running_word_counts(spark, sf0001).collect()))


def test_callers_functions_get_exact_integers(spark):
    big = 9007199254740993
    df = spark.createDataFrame([(big, big), (big, None), (None, 1)], "k long, v long").coalesce(1)
    assert {r.m for r in C.map_scalar(df, "v", lambda x: x, LongType(), "m").collect()} == {big, None, 1}
    assert {r.e for r in C.flat_map(df, "v", lambda x: [x], LongType(), "e").collect()} == {big, 1}
    add = lambda a, b: a + b
    assert set(map(tuple, C.fold_by_key(df, ["k"], "v", add, 0, LongType()).collect())) == {(big, big), (None, 1)}
    assert [tuple(r) for r in C.fold_by_key(df.limit(0), [], "v", add, 0, LongType()).collect()] == [(0,)]
