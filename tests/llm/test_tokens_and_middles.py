"""Encoding against the vocabulary's own library, and texts rearranged for filling in the middle."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rivulet.llm import bpe, fill_in_middle
from rivulet.llm.wavelet import WaveletMatrix
from tests.llm.rows import documents, made_up_texts, saved, words

# Made up: odd white space, scripts, digits, marks, a special token, characters that newer Unicode releases
# assign, and a word without any end.
ODD = [None, "", " ", "\n\n  x", "it's  we'll '", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "½ ²3 ٣٤",
       "é​﻿\x00\x1c\x85 　z", "࢏a1წ5 \U00010940!", "日本語 텍스트 🙂🙂", "ab" * 40_000, "\t" * 300]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encoding_equals_the_library(spark, tmp_path):
    texts = [*ODD, *made_up_texts(8)]
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    folder = saved(documents(spark, texts), tmp_path)
    got = {r.doc_id: tuple(r)[1:] for r in bpe.document_tokens(spark, folder).collect()}
    for i, text in enumerate(texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), sha(",".join(map(str, ids))), sha(known.decode(ids, skip_special_tokens=False))), i


def test_ids_and_decoding_of_any_table(spark):
    vocabulary = bpe.read_vocabulary()
    rows = bpe.encoded(documents(spark, ["a b", None]), vocabulary, name="shard")
    assert {r.doc_id: r.shard for r in rows.collect()} == {0: vocabulary.encode("a b"), 1: []}
    assert bpe.encoded(rows.limit(0), vocabulary).count() == 0
    assert {r.text for r in bpe.decoded(rows, vocabulary, "shard", "text").collect()} == {"a b", ""}
    assert vocabulary.encode("<|endoftext|>", special=False) != vocabulary.encode("<|endoftext|>") == [50256]
    assert vocabulary.decode(vocabulary.encode("é")[:1] + [vocabulary.first[255]]).endswith("�")


def test_wavelet_ranks():
    values = np.array(random.Random(4).choices(range(8), k=500), np.uint8)
    matrix = WaveletMatrix(values, 3)
    places = np.arange(501)
    for value in range(8):
        assert matrix.rank(value, places).tolist() == [int((values[:p] == value).sum()) for p in places]
    assert matrix.find([1, 6], np.array([1, 9999]), np.array([0, 0]), np.array([500, 500])).tolist() == [
        int(np.flatnonzero(np.isin(values, [1, 6]))[0]) + 1, 500]


def plain_middle(i, text):
    """Form, sizes and output of a text cut by characters."""
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    front, middle, back = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{back}<P>{front}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{front}<S>{back}<M>{middle}"


def test_middles_by_character(spark, tmp_path):
    texts = [*ODD, *made_up_texts(9, n=200), "x <P> y", "<M", "é" * 70_000]
    rows = fill_in_middle.document_middles(spark, saved(documents(spark, texts), tmp_path)).collect()
    got = {r.doc_id: tuple(r)[1:] for r in rows}
    for i, text in enumerate(texts):
        *facts, output = plain_middle(i, text or "")
        assert got[i] == (*facts, sha(output), sha(text or "")), i
    assert {g[1] for g in got.values()} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", ["word", "line"])
def test_middles_by_word_and_line(spark, unit):
    texts = made_up_texts(10)
    docs = documents(spark, texts).withColumnRenamed("lang", "fim")
    for row in fill_in_middle.fill_in_middle(docs, unit=unit, percent=100, suffix_first=0).collect():
        text, found = texts[row.doc_id] or "", row.fim
        assert found.n == (len(words(text)) if unit == "word" else text.count("\n") + bool(text) - text.endswith("\n"))
        if found.form == "psm":
            front, rest = found.output[3:].split("<S>")
            back, middle = rest.split("<M>")
            assert front + middle + back == text
            if unit == "word":
                assert words(front) + words(middle) + words(back) == words(text)
            else:
                assert all(part[-1:] in ("", "\n") or part == text for part in (front, front + middle))
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
