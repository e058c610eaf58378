"""Near-duplicate groups against a comparison of all pairs."""

import random

import pytest

from rivulet.llm import shingle_join
from tests.llm.rows import documents, made_up_texts, words


def plain_groups(texts, percent=80):
    sets = []
    for text in texts:
        w = ["".join(c.lower() if c < "\x80" else c for c in x) for x in words(text)]
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((top(i), top(j)))
                group[y] = x
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def families(seed):
    """Large families of near copies at all distances from their source, and a passage that many share."""
    rng = random.Random(seed)
    soup = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    passage, texts = soup(30), []
    for _ in range(6):
        source = soup(rng.choice([12, 40, 90, 200]))
        for _ in range(45):
            copy = list(source)
            for _ in range(rng.randrange(1 + len(copy) // 30)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy).upper() if rng.random() < 0.2 else " ".join(copy))
    texts += [" ".join(soup(rng.randrange(12)) + passage + soup(rng.randrange(12))) for _ in range(60)]
    texts += ["É é é é é", "é É é é é", "a b", "A B", "a b c"]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("frequent,group", [(100, 1_000_000), (3, 1_000_000), (3, 2_000)])
def test_groups_match_all_pairs(spark, monkeypatch, frequent, group):
    monkeypatch.setattr(shingle_join, "GROUP_SHINGLES", group)
    texts = families(frequent) + made_up_texts(frequent)
    got = {r.doc_id: tuple(r)[1:] for r in shingle_join.near_duplicates(
        documents(spark, texts), frequent=frequent).collect()}
    assert [got[i] for i in range(len(texts))] == plain_groups(texts)


def test_empty_and_repeated_rows(spark):
    docs = documents(spark, [None, "a b c d e f"])
    assert shingle_join.near_duplicates(docs.limit(0)).count() == 0
    rows = shingle_join.near_duplicates(docs.unionAll(docs)).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0)] * 2 + [(1, 2, 1)] * 2
