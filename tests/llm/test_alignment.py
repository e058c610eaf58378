"""Alignment of two vocabularies against a plain version with the vocabularies' own libraries."""

import hashlib
import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from rivulet.llm import alignment
from rivulet.llm.bpe import byte_letters
from rivulet.llm.perfect_hash import PerfectHash
from tests.llm.rows import documents, made_up_texts, saved
from tests.llm.test_tokens_and_middles import ODD

# Made up: the sign that stands for a blank inside a vocabulary, blanks at the ends, names of special tokens.
TEXTS = [*ODD, "a▁b", "▁", " x ", "x  ", "   ", "<s> </s><unk> <0x41>", *made_up_texts(11)]


def plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    letters = byte_letters()
    cut = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        sides = ([bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in ((i, second.id_to_piece(i)) for i in b)])
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(s) != whole for s in sides):
            cut.append([])
            continue
        groups, i, j, ends = [], 0, 0, [np.cumsum([len(x) for x in s]).tolist() for s in sides]
        for end in sorted({*ends[0]} & {*ends[1]}):
            k, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        cut.append(groups)
    count = Counter((a[-1], b[-1]) for groups in cut for a, b in groups)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    for groups in cut:
        times = [(count[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
               sum(n == most for n, most in times), sum(n for n, _ in times),
               hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_equals_a_plain_version(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "PART", 500)
    folder = saved(documents(spark, TEXTS), tmp_path)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignment(spark, folder).collect()}
    for i, expected in enumerate(plain(TEXTS)):
        assert got[i] == expected, (i, TEXTS[i])


def test_empty_table(spark):
    rows = alignment.token_alignment(documents(spark, ["x"]).limit(0), alignment.read_vocabularies())
    assert rows.count() == 0


def test_perfect_hash():
    keys = np.arange(0, 90_000, 3, dtype=np.uint64) ** np.uint64(2)
    known = PerfectHash(np.concatenate([keys, keys[:5]]))
    assert sorted(known.places(keys)) == list(range(len(keys)))
    assert (known.places(keys + np.uint64(1)) == -1).sum() >= len(keys) - 1
    assert len(PerfectHash(keys[:0])) == 0 and known.places(keys[:0]).tolist() == []
