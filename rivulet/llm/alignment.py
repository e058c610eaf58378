"""Which tokens of two vocabularies stand for each other.

Both vocabularies cut the same bytes.  Where tokens of both end at one byte,
the two are linked, and the places where that happens cut a text into groups
of tokens with equal bytes.  Of two linked tokens one is the ending of the
other, so the vocabularies alone tell which pairs can occur; a minimal perfect
hash gives each of them a place in one vector of counts.

Texts are encoded once; their ids are kept as a table in the shared folder.
The first pass over it fills a vector of counts in every task, and the vectors
are added up in a tree of shuffles.  The second pass aligns the ids again and
looks up how often each link occurs in the whole corpus.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import Bpe, read_vocabulary
from rivulet.llm.columns import with_made
from rivulet.llm.perfect_hash import PerfectHash
from rivulet.llm.words import documents
from rivulet.session import run_folder, ship_package

PIECES = "piece_bpe_32k.model"
# The same split pattern as in ``bpe``, in the notation of the quick encoder.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Tokens aligned at a time.
PART = 250_000
# Vectors travel in slices; so many of them are added up in one task at each level of the tree.
SLICES, FAN = 16, 64
VECTORS = "task int, slice int, counts binary"


class Pieces:
    """A vocabulary of pieces that starts every text with a blank; ``model`` is the content of its file."""

    def __init__(self, model: bytes):
        self.__setstate__(model)

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.model = model
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.encoder.id_to_piece, range(len(self.encoder)))
        self.entries = [bytes([int(p[3:5], 16)]) if self.encoder.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]


class Vocabularies:
    """The two vocabularies with the pairs of their tokens that can end together."""

    def __init__(self, a: Bpe, b: Pieces):
        self.a, self.b = a, b
        self.sizes = [np.array([len(e) for e in v.entries]) for v in (a, b)]
        self.code = "H" if max(map(len, self.sizes)) <= 1 << 16 else "I"
        self.pairs = PerfectHash(self._endings())
        # How ids are written inside a group and at the end of either half of it.
        self.names = [f"{i}{end}" for v, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(v.entries))]

    def _endings(self) -> np.ndarray:
        ids: tuple[dict, dict] = (defaultdict(list), defaultdict(list))
        for known, vocabulary in zip(ids, (self.a, self.b), strict=True):
            for i, entry in enumerate(vocabulary.entries):
                if entry:
                    known[entry].append(i)
        found = []
        for longer, shorter, scale in ((0, 1, (len(self.b.entries), 1)), (1, 0, (1, len(self.b.entries)))):
            for entry, own in ids[longer].items():
                for start in range(len(entry)):
                    found += [i * scale[0] + j * scale[1] for j in ids[shorter].get(entry[start:], ()) for i in own]
        return np.array(found, np.uint64)

    @cached_property
    def quick(self) -> tiktoken.Encoding:
        """An encoder for the first vocabulary, whose merges are in the order of its ids."""
        ranks = {e: i for i, e in enumerate(self.a.entries) if i not in self.a.added.values()}
        return tiktoken.Encoding("first", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> tuple[Sequence[int], Sequence[int]]:
        """Both lists of ids; empty unless both stand for exactly a blank and the text.

        The first vocabulary has an entry for every byte, so only the second one can fail to.
        """
        if not text:
            return (), ()
        spaced = " " + text
        a = self.a.encode(spaced, special=False) if self.a.has_unusual(text) else self.quick.encode_ordinary(spaced)
        b = self.b.encoder.encode(text)
        return (a, b) if b"".join(map(self.b.entries.__getitem__, b)) == spaced.encode() else ((), ())


def encode_both(df: DataFrame, vocabularies: Vocabularies, text: str = "text") -> DataFrame:
    """Adds ``ids_a`` and ``ids_b``: the ids of every text in either vocabulary, as packed numbers."""
    shared = df.sparkSession.sparkContext.broadcast(vocabularies)

    def make(texts: pa.Array) -> list[pa.Array]:
        found = [shared.value.encode(text.as_py()) for text in texts]
        return [pa.array([array(shared.value.code, ids[k]).tobytes() for ids in found], pa.binary()) for k in (0, 1)]

    return with_made(df, [text], {"ids_a": "binary", "ids_b": "binary"}, make)


def unpacked(column: pa.BinaryArray, code: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of packed ones, and the bounds of each row."""
    width = np.dtype(code).itemsize
    _, bounds, body = column.buffers()
    bounds = np.frombuffer(bounds, np.int32)[column.offset:column.offset + len(column) + 1] // width
    return np.frombuffer(body, code, int(bounds[-1])) if bounds[-1] else np.zeros(0, code), bounds.astype(np.int64)


class Aligned(NamedTuple):
    """Ids of some texts end to end, the bounds of each text, and where linked tokens stand."""

    ids: tuple[np.ndarray, np.ndarray]
    bounds: tuple[np.ndarray, np.ndarray]
    links: tuple[np.ndarray, np.ndarray]
    places: np.ndarray


def align(ids_a: pa.BinaryArray, ids_b: pa.BinaryArray, known: Vocabularies) -> Iterator[Aligned]:
    """Alignments of some texts at a time, so that memory stays bounded by them or by one long text."""
    numbers, offsets = zip(*(unpacked(x, known.code) for x in (ids_a, ids_b)), strict=True)
    first = 0
    while first < len(ids_a):
        last = max(first + 1, int(np.searchsorted(offsets[0], offsets[0][first] + PART, "right")) - 1)
        ids = tuple(x[o[first]:o[last]] for x, o in zip(numbers, offsets, strict=True))
        ends = [np.cumsum(s[x]) for s, x in zip(known.sizes, ids, strict=True)]
        # Each text has as many bytes in either vocabulary, so ends of different texts never meet.
        place = np.searchsorted(ends[1], ends[0])
        at = np.flatnonzero(ends[1][place] == ends[0]) if len(place) else place
        pairs = ids[0][at].astype(np.uint64) * np.uint64(len(known.b.entries)) + ids[1][place[at]].astype(np.uint64)
        yield Aligned(ids, tuple(o[first:last + 1] - o[first] for o in offsets), (at, place[at]), known.pairs.places(pairs))
        first = last


def count_links(encoded: DataFrame, vocabularies: Vocabularies) -> np.ndarray:
    """How often each pair of tokens is linked in a table of ids, by its place in ``vocabularies.pairs``.

    The result is as long as the number of possible pairs, whatever the table's size.
    """
    ship_package(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabularies)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.pairs), np.int64)
        for batch in batches:
            for part in align(*batch.columns, shared.value):
                total += np.bincount(part.places, minlength=len(total))
        slices = [s.tobytes() for s in np.array_split(total, SLICES)]
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()] * SLICES, pa.int32()),
                                          pa.array(range(SLICES), pa.int32()), pa.array(slices, pa.binary())],
                                         names=["task", "slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, total = None, 0
        for batch in batches:
            for row, counts in enumerate(batch.column("counts")):
                first = first or [batch.column(name)[row].as_py() for name in ("task", "slice")]
                total = total + np.frombuffer(counts.as_py(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([first[0]], pa.int32()), pa.array([first[1]], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], names=["task", "slice", "counts"])

    vectors = encoded.select("ids_a", "ids_b").mapInArrow(count, VECTORS)
    branches = vectors.groupBy((F.col("task") % FAN).alias("branch"), "slice").applyInArrow(add, VECTORS)
    rows = branches.groupBy("slice").applyInArrow(add, VECTORS).collect()
    slices = [np.frombuffer(r.counts, np.int64) for r in sorted(rows, key=lambda r: r.slice)]
    return np.concatenate(slices) if slices else np.zeros(len(vocabularies.pairs), np.int64)


def _groups(part: Aligned, names: list[str], size_a: int, size_b: int) -> Iterator[str]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first vocabulary, then of the second."""
    last = [np.zeros(len(ids), bool) for ids in part.ids]
    for marks, at in zip(last, part.links, strict=True):
        marks[at] = True
    # Groups that are over before each token.
    group = [np.cumsum(x) - x for x in last]
    over = [np.append(0, at + 1) for at in part.links]
    merged = np.zeros(sum(map(len, part.ids)), np.int64)
    merged[np.arange(len(group[0])) + over[1][group[0]]] = part.ids[0] + size_a * last[0]
    merged[np.arange(len(group[1])) + over[0][group[1] + 1]] = part.ids[1] + size_b * last[1] + 2 * size_a
    ends = part.bounds[0] + part.bounds[1]
    for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield "".join(map(names.__getitem__, merged[low:high].tolist()))[:-1]


def token_alignment(df: DataFrame, vocabularies: Vocabularies, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of every text align, and how common its links are in the whole table.

    Returns the key, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links that are the most frequent one of their second token, ties
    included), ``count_sum`` (summed frequency of the links) and ``groups``, which
    lists the ids.  Null and empty texts, and texts that a vocabulary cannot
    give back byte by byte, have no tokens.  Rows of equal key stay apart.
    """
    spark = df.sparkSession
    folder = run_folder(spark, "token_alignment")
    encode_both(df.select(F.col(f"`{key}`").alias("_key"), text), vocabularies, text).select(
        "_key", "ids_a", "ids_b").write.parquet(folder)
    encoded = spark.read.parquet(folder)
    total = count_links(encoded, vocabularies)
    size_a, size_b = len(vocabularies.a.entries), len(vocabularies.b.entries)
    best = np.zeros(size_b, np.int64)
    np.maximum.at(best, (vocabularies.pairs.keys % np.uint64(size_b)).astype(np.int64), total)
    shared = spark.sparkContext.broadcast((vocabularies, total, best))
    columns = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

    def make(ids_a: pa.BinaryArray, ids_b: pa.BinaryArray) -> list[pa.Array]:
        known, total, best = shared.value
        numbers, groups = [np.zeros((len(columns), 0), np.int64)], []
        for part in align(ids_a, ids_b, known):
            times = total[part.places]
            cuts = np.searchsorted(part.links[0], part.bounds[0])
            links = np.diff(cuts)
            sums = [np.diff(np.append(0, np.cumsum(x))[cuts]) for x in (times == best[part.ids[1][part.links[1]]], times)]
            numbers.append(np.stack([*map(np.diff, part.bounds), links, links, *sums]))
            groups += _groups(part, known.names, size_a, size_b)
        return [*(pa.array(n, pa.int64()) for n in np.concatenate(numbers, axis=1)), pa.array(groups, pa.string())]

    found = with_made(encoded, ["ids_a", "ids_b"], dict.fromkeys(columns, "long") | {"groups": "string"}, make)
    return found.select(F.col("_key").alias(key), *columns, "groups")


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Reads the two vocabulary files on the driver; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES), "rb") as file:
        return Vocabularies(read_vocabulary(folder), Pieces(file.read()))


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How two vocabularies cut every document, with a digest of the aligned groups."""
    rows = token_alignment(documents(spark, data_dir, "doc_id", "text"), read_vocabularies(tokenizer_dir))
    return rows.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
