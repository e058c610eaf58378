"""Tokens and text predicates.

A token is a piece of a line between single spaces (U+0020).  Case,
punctuation, tabs and carriage returns stay inside tokens.  Corpus
statistics drop the empty pieces that double, leading and trailing spaces
produce; the line-stream word counts keep them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import ship_package

SEPARATOR = " "
# Up to so many terms, a text is searched for each of them in turn.
FEW_TERMS = 16


def token_array(line: Column | str, keep_empty: bool = False) -> Column:
    """Array of the line's tokens (``split`` keeps inner and trailing empties)."""
    pieces = F.split(F.col(line) if isinstance(line, str) else line, SEPARATOR, -1)
    if keep_empty:
        return pieces
    return F.filter(pieces, lambda t: t != F.lit(""))


def tokenize(df: DataFrame, col: str, out: str = "word", keep_empty: bool = False,
             keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of ``col``, carrying the ``keep`` columns along."""
    return df.select(*keep, F.explode(token_array(col, keep_empty)).alias(out))


def filter_contains(df: DataFrame, col: str, needle: str) -> DataFrame:
    """Keep rows whose ``col`` contains ``needle``, case-sensitively."""
    return df.filter(F.col(col).contains(needle))


def mentions_any(col: Column | str, terms: Sequence[str]) -> Column:
    """True when the text contains one of ``terms``, ignoring case.

    Both sides are lower-cased with Spark's full Unicode mapping.
    """
    text = F.lower(F.col(col) if isinstance(col, str) else col)
    if not terms:
        return F.lit(False)
    cond = None
    for term in terms:
        hit = text.contains(F.lower(F.lit(term)))
        cond = hit if cond is None else (cond | hit)
    return cond


def contains_any(spark: SparkSession, text: Column, terms: Sequence[str]) -> Column:
    """True when ``text`` contains one of ``terms``, which may be many thousands.

    Every Python worker builds one Aho-Corasick automaton of the terms and
    reads each text once, up to its first match.  Needs pyahocorasick.
    """
    ship_package(spark)
    wanted = list(terms)

    @F.pandas_udf("boolean")
    def found(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for term in wanted:
            automaton.add_word(term)
        automaton.make_automaton()
        for batch in texts:
            yield pd.Series([t is not None and next(automaton.iter(t), None) is not None for t in batch], dtype=bool)

    return found(text)


def track_keywords(df: DataFrame, col: str, terms: Sequence[str]) -> DataFrame:
    """Keep rows whose non-NULL text mentions a tracked term, ignoring case.

    A few terms are searched one by one inside the JVM; a longer list is
    matched in one pass over the text (:func:`contains_any`).
    """
    texts = df.filter(F.col(col).isNotNull())
    if len(terms) <= FEW_TERMS:
        return texts.filter(mentions_any(col, terms))
    spark = df.sparkSession
    # Spark lower-cases the terms as well, so that both sides follow the same Unicode mapping.
    lowered = spark.createDataFrame([(t,) for t in terms], "term string").select(F.lower("term")).distinct()
    needles = [r[0] for r in lowered.collect()]
    return texts if "" in needles else texts.filter(contains_any(spark, F.lower(col), needles))


def upper_each(col: Column | str) -> Column:
    """Upper-case every string of an array (full Unicode mapping: 'ß' -> 'SS')."""
    return F.transform(F.col(col) if isinstance(col, str) else col, F.upper)


def text_length(col: Column | str) -> Column:
    """Length in Unicode code points (an emoji counts 1)."""
    return F.length(F.col(col) if isinstance(col, str) else col)


def explode_array(df: DataFrame, col: str, out: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per array element; an empty or NULL array gives no row."""
    return df.select(*keep, F.explode(F.col(col)).alias(out))
