"""Sources and sinks: text files, line streams, topic captures, messages."""

import json
import os
import tempfile

import pytest
from rivulet.plans.corpus import word_report
from rivulet.session import checkpoint_root
from rivulet.sources.sinks import as_messages, publish
from rivulet.sources.text import read_text


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-sources-")


def test_each_text_file_is_a_corpus(spark, folder):
    for name, text in [("a.txt", "the cat  the\nThe cat.\n\n"), ("b.txt", "dog dog\n")]:
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    lines = read_text(spark, [os.path.join(folder, "a.txt"), os.path.join(folder, "b.txt")])
    got = {(r.book, r["rank"]): (r.word, r["count"], r.token_total)
           for r in word_report(lines, k=1).collect()}
    assert got == {("a.txt", 1): ("the", 2, 5), ("b.txt", 1): ("dog", 2, 2)}


def test_messages_round_trip(spark, folder):
    df = spark.createDataFrame([(1, "a", None), (2, "é", 3.5)], "id long, name string, x double")
    out = os.path.join(folder, "msgs")
    publish(df, path=out)
    back = spark.read.parquet(out).collect()
    assert all(r.key is None for r in back)
    decoded = sorted((json.loads(bytes(r.value).decode("utf-8")) for r in back),
                     key=lambda d: d["id"])
    assert decoded == [{"id": 1, "name": "a"}, {"id": 2, "name": "é", "x": 3.5}]
    keyed = as_messages(df, key_cols=["id"]).collect()
    assert sorted(json.loads(bytes(r.key))["id"] for r in keyed) == [1, 2]


def test_checkpoint_root_comes_from_the_session(spark):
    assert checkpoint_root(spark) == spark.sparkContext.getConf().get(
        "spark.checkpoint.dir").rstrip("/")
