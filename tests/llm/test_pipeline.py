"""The whole preparation of a small invented corpus."""

import random

import corpus_pipeline
from rivulet.llm.contamination import find_overlap, without
from tests.llm.rows import documents, saved


def good(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and"]) if i % 4 == 0 else f"w{rng.randrange(9999)}" for i in range(n))


def test_pipeline(spark, tmp_path):
    passage = good("item", 30)
    texts = [good(i) for i in range(40)]
    texts += [texts[0], texts[1] + " more", good("a") + "\n" + passage + ". " + good("b"), passage + " " + good("c", 25),
              "short", None, "", "same " * 100]
    folder = saved(documents(spark, texts), tmp_path)
    items = spark.createDataFrame([("q", passage), ("r", None)], "item_id string, text string")
    saved(items, folder, "benchmark")
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert ids <= {*range(40), 42} and len(ids) > 20
    assert all(0 <= r.shard < 8 and r.n_chars == len(r.text) for r in rows)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, folder)
    assert {r.doc_id for r in docs.collect()} == {*range(40), 42, 43}
    cut = corpus_pipeline.cut_benchmark_passages(spark, docs, folder)
    kept = {r.doc_id: r.text for r in cut.collect()}
    assert set(kept) == {*range(40), 42} and all(kept[i] == texts[i] for i in range(40))
    assert kept[42] == good("a") + "\n. " + good("b")
    assert find_overlap(cut, items).filter("size(overlap.spans) > 0").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, ["x"]).limit(0), folder).count() == 0


def test_cutting_words():
    assert without("A b, c-d é!", [(1, 3)]) == "A -d é!"
    assert without(None, []) is None
