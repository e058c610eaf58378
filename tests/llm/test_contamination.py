"""Benchmark overlap against a plain search for every window."""

import hashlib
import random
import re

from rivulet.llm import contamination
from tests.llm.rows import documents, saved


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items, window=10):
    words, hit, names = plain(text), set(), set()
    for name, item in items:
        item = plain(item)
        size = min(window, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(words) - size + 1):
                if words[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(str(name))
    return len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def random_case(seed):
    rng = random.Random(seed)
    vocab = ["a", "B", "é", "c-d", "7"]
    soup = lambda n: " ".join(rng.choice(vocab) for _ in range(n))
    items = [(i, soup(rng.choice([1, 3, 9, 10, 14, 25]))) for i in range(8)]
    items += [(20, None), (21, ""), (22, "-- --"), (3, items[0][1])]
    texts = [soup(rng.randint(0, 60)) for _ in range(30)]
    texts += [f"zz {items[i % 8][1]}, zz {soup(8)} zz" for i in range(12)] + [None, "", "..."]
    return items, texts


def test_overlap_matches_plain_search(spark, tmp_path, monkeypatch):
    for seed, most in ((1, 10 ** 6), (2, 30)):
        monkeypatch.setattr(contamination, "MAX_AUTOMATON_WORDS", most)
        items, texts = random_case(seed)
        items = [x for x in items if len(plain(x[1])) != 1]
        folder = saved(documents(spark, texts), tmp_path / str(seed))
        saved(spark.createDataFrame(items, "item_id long, text string"), folder, "benchmark")
        rows = contamination.benchmark_overlap(spark, folder).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert tuple(r)[1:5] == expected(texts[r.doc_id], items), (seed, texts[r.doc_id])
            assert r.contaminated == (r.n_hit > 0)


def test_empty_tables_and_clashing_columns(spark):
    docs = documents(spark, ["one two"])
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert contamination.find_overlap(docs.limit(0), items).count() == 0
    found = contamination.find_overlap(docs, items.limit(0), name="spans").first()
    assert found["spans"]["n_words"] == 2 and found["spans"]["items"] == []
