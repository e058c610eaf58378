"""Byte-pair encoding and decoding with a given vocabulary.

A text is cut into words by the vocabulary's split pattern.  The bytes of a
word form a doubly linked list of symbols; a priority queue holds its
neighbouring pairs by merge rank, leftmost first.  The best pair is merged in
place and its new neighbours are queued; entries whose symbols changed in the
meantime are skipped.  A word of n bytes takes n log n steps, so texts without
any blank stay affordable.  Decoding joins the bytes of the vocabulary entries.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from rivulet.llm.columns import with_made
from rivulet.llm.words import documents

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies cut a text into words: letters, digits, other signs, white space.
SPLIT = re.compile(r"'(?:[sdmt]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Words remembered with their symbols in every Python worker, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 500_000, 32


def byte_letters() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """Results of ``make`` by argument, for short arguments and up to a bounded number.

    The first ones stay: frequent arguments come early.
    """

    def __init__(self, make):
        self.make = make

    def __missing__(self, word):
        found = self.make(word)
        if len(word) <= REMEMBERED_LENGTH and len(self) < REMEMBERED:
            self[word] = found
        return found


class Bpe:
    """A byte-level vocabulary; ``definition`` is the text of a ``tokenizer.json`` file."""

    def __init__(self, definition: str):
        self._load(definition)

    def __getstate__(self):
        return self.definition

    def __setstate__(self, definition: str):
        self._load(definition)

    def _load(self, definition: str) -> None:
        self.definition = definition
        made = json.loads(definition)
        model, letters = made["model"], byte_letters()
        split = made["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split["add_prefix_space"] or made["normalizer"]
                or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")):
            raise ValueError("only byte-level vocabularies without a prefix blank and a normalizer are supported")
        ids: dict[str, int] = model["vocab"]
        added = {a["content"]: a["id"] for a in made["added_tokens"]}
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in made["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings are not supported")
        self.entries = [b""] * (1 + max(chain(ids.values(), added.values())))
        for entry, i in ids.items():
            self.entries[i] = bytes(letters[c] for c in entry)
        for entry, i in added.items():
            self.entries[i] = entry.encode()
        self.added = added
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.first = [ids[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.known = Remembered(self.merged)
        self.unusual = Remembered(lambda c: unicodedata.category(c) in ("Cn", "Co", "Nl", "No") or "\x1c" <= c <= "\x1f")

    def merged(self, word: str) -> tuple[int, ...]:
        """The symbols of one word."""
        first, merges = self.first, self.merges
        symbols = [first[b] for b in word.encode()]
        n = len(symbols)
        # Neighbours of every symbol; one that was merged into its left neighbour is -1.
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # Ranks are distinct, so entries compare by rank and then by place.
        order = [(merge[0], i, merge[1], symbols[i], symbols[i + 1]) for i in range(n - 1)
                 if (merge := merges.get((symbols[i], symbols[i + 1])))]
        heapq.heapify(order)
        while order:
            _, i, made, left, right = heapq.heappop(order)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if merge := merges.get((made, symbols[k])):
                    heapq.heappush(order, (merge[0], i, merge[1], made, symbols[k]))
            h = before[i]
            if h >= 0 and (merge := merges.get((symbols[h], made))):
                heapq.heappush(order, (merge[0], h, merge[1], symbols[h], made))
        return tuple(s for s in symbols if s >= 0)

    def words(self, text: str) -> list[str]:
        """The words that are encoded on their own.

        Python and the vocabulary's own library disagree on the kind of a few
        characters: unassigned ones, numbers that are no digits, and some
        control characters.  The library cuts texts that hold any of them.
        """
        if self.has_unusual(text):
            return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]
        return SPLIT.findall(text)

    def has_unusual(self, text: str) -> bool:
        return any(map(self.unusual.__getitem__, set(text)))

    def encode(self, text: str | None, special: bool = True) -> list[int]:
        """Ids of a text; with ``special``, the names of special tokens in it become those tokens."""
        text = text or ""
        if special and self.special and (parts := self.special.split(text))[1:]:
            return [i for part in parts for i in
                    ((self.added[part],) if part in self.added else self.encode(part, False))]
        return list(chain.from_iterable(map(self.known.__getitem__, self.words(text))))

    def decode(self, ids: Sequence[int]) -> str:
        """The text of some ids; bytes that make no character become replacement characters."""
        return b"".join(map(self.entries.__getitem__, ids)).decode("utf-8", "replace")


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> Bpe:
    """Reads a vocabulary file on the driver; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return Bpe(file.read())


def encoded(df: DataFrame, bpe: Bpe, text: str = "text", name: str = "ids", special: bool = True) -> DataFrame:
    """Adds ``name``: the ids of every whole text as an array; empty for null and empty texts.

    Only the vocabulary travels to the executors, a file of some megabytes.
    An existing column of that name is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    def make(texts: pa.Array) -> list[pa.Array]:
        found, bounds = [], [0]
        for value in texts:
            found.append(np.array(shared.value.encode(value.as_py(), special), np.int32))
            bounds.append(bounds[-1] + len(found[-1]))
        return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(found or [[]]), pa.int32()))]

    return with_made(df, [text], {name: "array<int>"}, make)


def decoded(df: DataFrame, bpe: Bpe, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Adds ``name``: the text of an array of ids; empty for null and empty arrays."""
    shared = df.sparkSession.sparkContext.broadcast(bpe)

    def make(arrays: pa.Array) -> list[pa.Array]:
        arrays = arrays.fill_null([])
        bounds, numbers = arrays.offsets.to_pylist(), arrays.values.to_numpy()
        return [pa.array([shared.value.decode(numbers[a:b].tolist()) for a, b in pairwise(bounds)], pa.string())]

    return with_made(df, [ids], {name: "string"}, make)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    bpe = read_vocabulary(tokenizer_dir)
    rows = decoded(encoded(documents(spark, data_dir, "doc_id", "text"), bpe).drop("text"), bpe)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
