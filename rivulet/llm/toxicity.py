"""Toxicity by a weighted lexicon, matched with Aho-Corasick after folding disguises.

Texts are lower-cased; look-alike letters of other scripts, digits and signs
that stand for letters are folded, and punctuation becomes blanks.  The
lexicon holds whole words and word beginnings.  Matched weights, without those
inside an exception phrase, are divided by the length of the text.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate
from typing import TYPE_CHECKING, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.training import fold, labelled_texts
from rivulet.llm.words import documents
from rivulet.session import ship_package
from rivulet.sources.tables import read_table

if TYPE_CHECKING:
    import ahocorasick

# Labelled texts of each class used to learn the lexicon, at most.
SAMPLE_ROWS = 3000
SHORTEST, LONGEST = 4, 7
LEAST_TEXTS = 4
LEAST_SHARE = 0.97

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {"а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m",
               "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i",
               "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x"}
# Digits and signs written for letters.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Phrases in which an insulting word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "sore loser")

_FOLD = str.maketrans({c: " " for c in "\t\n\x0b\f\r.,;:!?\"'()[]{}<>|/\\*#%&+=_~`^-"}
                      | {c: None for c in "­​‌‍⁠﻿"} | LOOK_ALIKES | STAND_INS)


class Lexicon(NamedTuple):
    """``weights`` by pattern: a word with a blank on both sides, or a beginning with one before it."""

    weights: Mapping[str, float]
    half: float
    exceptions: Sequence[str] = EXCEPTIONS


def folded(text: str | None) -> str:
    """Folded words with one blank before, between and after them."""
    return f" {' '.join((text or '').lower().translate(_FOLD).split())} "


def automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    import ahocorasick  # Here alone, so that the library loads without it.

    found = ahocorasick.Automaton()
    for pattern, weight in lexicon.weights.items():
        found.add_word(pattern, (len(pattern), weight))
    for phrase in lexicon.exceptions:
        found.add_word(phrase := folded(phrase), (len(phrase), None))
    found.make_automaton()
    return found


def density(text: str | None, terms: ahocorasick.Automaton) -> float:
    """Matched weight per word, exceptions left out."""
    if not len(terms):
        return 0.0
    body = folded(text)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in terms.iter(body)]
    if not hits:
        return 0.0
    # By start, how far the exceptions that have begun reach at most.
    harmless = sorted((start, end) for start, end, weight in hits if weight is None)
    starts, reach = [start for start, _ in harmless], [-1, *accumulate((end for _, end in harmless), max)]
    total = sum(weight for start, end, weight in hits
                if weight is not None and reach[bisect_right(starts, start)] < end)
    return total / (body.count(" ") - 1)


def fit(texts: Sequence[str], labels: Sequence[int]) -> Lexicon:
    """Words and word beginnings found almost only in toxic texts, weighted by how much so.

    A beginning makes longer terms that start with it needless.  ``half``, the
    density that scores one half, is the one that best parts the two classes.
    """
    seen = (Counter(), Counter())
    sizes = Counter(labels)
    for text, label in zip(texts, labels, strict=True):
        words = set(folded(text).split())
        seen[label].update({f" {w} " for w in words}
                           | {f" {w[:n]}" for w in words for n in range(SHORTEST, LONGEST + 1) if len(w) >= n})
    weights: dict[str, float] = {}
    for term, n in sorted(seen[1].items(), key=lambda x: (len(x[0]), x[0])):
        toxic, clean = n / sizes[1], seen[0][term] / max(1, sizes[0])
        if n < LEAST_TEXTS or toxic < LEAST_SHARE * (toxic + clean):
            continue
        if any(term[:k] in weights for k in range(SHORTEST + 1, len(term))):
            continue
        weights[term] = math.log((toxic + 1e-4) / (clean + 1e-4))
    terms = automaton(Lexicon(weights, 1.0))
    found = sorted((density(text, terms), label) for text, label in zip(texts, labels, strict=True))
    best, half, wrong = None, 1e-6, sizes[0]
    for (value, label), (after, _) in zip(found, found[1:], strict=False):
        wrong += 1 if label else -1
        if value < after and (best is None or wrong < best):
            best, half = wrong, (value + after) / 2 if value else after / 4
    return Lexicon(weights, half)


def score(df: DataFrame, lexicon: Lexicon, text: str = "text", name: str = "score") -> DataFrame:
    """Adds ``name``: toxicity from 0 to 1, 0 for texts without matches and for null texts.

    An existing column of that name is replaced.
    """
    df = df.drop(name).withColumn(name, F.lit(0.0))
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, half = automaton(shared.value), shared.value.half
        for batch in batches:
            found = [density(t.as_py(), terms) for t in batch.column(batch.schema.get_field_index(text))]
            columns = batch.columns
            columns[-1] = pa.array([d / (d + half) for d in found], pa.float64())
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return df.mapInArrow(scored, df.schema)


def document_toxicity(spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Toxicity score of every document, with a lexicon learned from four fifths of the labels."""
    docs = documents(spark, data_dir, "doc_id", "text")
    known = read_table(spark, data_dir, "labels", ["doc_id", "toxic"]).filter(fold("doc_id", 5) != 0)
    lexicon = fit(*labelled_texts(docs, known, "toxic", sample_rows))
    return score(docs, lexicon).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                       (F.col("score") >= 0.5).cast("int").alias("predicted"))
