"""Removal of repeated passages and byte strings against plain versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rivulet.llm import repeated_bytes, shared_passages
from rivulet.llm.hashing import Texts
from tests.llm.rows import documents, made_up_texts, words


def plain_passages(texts, k):
    seen, out = set(), []
    for text in texts:
        w, gone = words(text), set()
        for i in range(len(w) - k + 1):
            run = tuple(w[i:i + k])
            if run in seen:
                gone |= set(range(i, i + k))
            seen.add(run)
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def plain_bytes(texts, n):
    bodies = [(t or "").encode() for t in texts]
    count = Counter(b[i:i + n] for b in bodies for i in range(len(b) - n + 1))
    out = []
    for b in bodies:
        gone = [False] * len(b)
        for i in range(len(b) - n + 1):
            if count[b[i:i + n]] > 1:
                gone[i:i + n] = [True] * n
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    return out


def tangled(seed):
    """Loops, branches and overlaps over a tiny vocabulary."""
    rng = random.Random(seed)
    loop = ["a", "b", "c", "a", "d"]
    return [" ".join((loop * 9)[rng.randrange(5):rng.randrange(5, 45)] + rng.choices("abcd", k=rng.randrange(20)))
            for _ in range(40)]


@pytest.mark.parametrize("chunk_bytes", [1500, 3_000_000])
def test_repeats(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(shared_passages.exchange.chunked, "__kwdefaults__", {"chunk_bytes": chunk_bytes})
    for texts, k in ((made_up_texts(3), 6), (tangled(1), 4), (made_up_texts(4, n=30, longest=200), 20)):
        got = {r.doc_id: tuple(r)[1:] for r in shared_passages.strip_repeats(documents(spark, texts), k=k).collect()}
        assert [got[i] for i in range(len(texts))] == plain_passages(texts, k)
    for texts, n in ((made_up_texts(5), 40), (tangled(2), 10), (made_up_texts(6, n=30, longest=200), 400)):
        rows = repeated_bytes.strip_repeated_bytes(documents(spark, texts), length=n).collect()
        got = {r.doc_id: (*tuple(r)[1:4], bytes(r.kept)) for r in rows}
        assert [got[i] for i in range(len(texts))] == plain_bytes(texts, n)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(map(str, range(30)))
    twice = documents(spark, [text]).unionAll(documents(spark, [text]))
    assert {r.n_removed for r in shared_passages.strip_repeats(twice).collect()} == {0}
    assert shared_passages.strip_repeats(twice.limit(0)).count() == 0
    assert {r.n_removed for r in repeated_bytes.strip_repeated_bytes(twice, length=20).collect()} == {len(text)}
    assert repeated_bytes.strip_repeated_bytes(twice.limit(0)).count() == 0


def test_digests(spark, tmp_path):
    documents(spark, ["x y", None]).write.parquet(f"{tmp_path}/documents.parquet")
    empty = hashlib.sha256(b"").hexdigest()
    assert {r.kept_sha256 for r in shared_passages.repeated_passage_removal(spark, str(tmp_path)).collect()} == {
        empty, hashlib.sha256(b"x y").hexdigest()}
    assert empty in {r.kept_sha256 for r in repeated_bytes.repeated_byte_removal(spark, str(tmp_path)).collect()}


def test_regular_words_of_equal_letters_stay_apart():
    """Made-up words in which two letters alternate so that sums of powers agree."""
    order = [bin(i).count("1") % 2 for i in range(1024)]
    words = ["".join("ab"[x ^ flip] for x in order) for flip in (0, 1)]
    assert len(set(Texts(pa.array([" ".join(words), *words])).words()[0].tolist())) == 2
    data = [np.frombuffer(w.encode(), np.uint8) for w in words]
    assert repeated_bytes._ranks(data[0], 1024) != repeated_bytes._ranks(data[1], 1024)


def test_shorter_shared_strings_are_noticed(spark):
    noise = ["".join(random.Random(i).choices("abcdefgh ", k=900)) for i in range(4)]  # Made-up texts.
    texts = [noise[0], noise[1][:300] + noise[0][:310] + noise[1][300:], noise[2], noise[3]]
    got = {r.doc_id: (r.n_removed, r.n_shared) for r in repeated_bytes.strip_repeated_bytes(documents(spark, texts)).collect()}
    assert {i: n for i, (n, _) in got.items()} == dict.fromkeys(range(4), 0)
    assert all(200 <= got[i][1] <= 310 for i in (0, 1)) and got[2][1] == got[3][1] == 0
