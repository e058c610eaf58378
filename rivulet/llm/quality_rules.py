"""Rule-based document quality: a threshold table compiled into one projection.

``measures`` computes text statistics with built-in functions only, and
``verdict`` turns a table of thresholds into one boolean expression over them.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.words import WHITE_SPACE, documents, let

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ["the", "and", "of", "to", "in", "a", "is", "that", "for", "it",
              "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "im",
              "le", "la", "les", "de", "et", "des", "en", "un", "une", "du",
              "el", "los", "las", "y", "que", "se", "con", "para", "por", "una"]


class Rule(NamedTuple):
    """A document fails when ``measure`` lies outside ``low`` to ``high`` (null: no bound)."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("word_length", 1.5, 20.0),
    Rule("symbol_ratio", None, 0.25),
    Rule("stop_word_ratio", 0.02, None),
    Rule("dup_line_ratio", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _blank_free(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def repeated_words(words: Column, window: int = 3) -> Column:
    """Number of words inside a run of ``window`` words that occurs twice or more.

    Runs are compared by 64-bit hash.  Their hashes are sorted with their
    positions, equal neighbours give the repeated starts, and each start adds
    the words up to the next start, ``window`` at most.
    """
    def starts(hashes: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.when((x["h"] == F.get(hashes, i - 1)["h"])
                          | (x["h"] == F.get(hashes, i + 1)["h"]), x["i"])

        return F.sort_array(F.filter(F.transform(hashes, same), F.isnotnull))

    def covered(at: Column) -> Column:
        def step(x: Column, i: Column) -> Column:
            return F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window)))

        return F.aggregate(F.transform(at, step), F.lit(0), lambda total, x: total + x)

    hashed = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (window - 1), F.lit(0))),
        lambda x, i: F.struct(
            F.xxhash64(x, *[F.get(words, i + k) for k in range(1, window)]).alias("h"),
            i.alias("i")))
    return let(F.sort_array(hashed), lambda hashes: let(starts(hashes), covered))


def measures(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """A struct of text statistics; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: _blank_free(x) != "")
    return let(words, lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(_blank_free(text)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(w).cast("long").alias("n_repeat_words"),
        F.size(F.filter(w, lambda v: F.lower(v).isin(list(stop_words))))
        .cast("long").alias("n_stop_words"))))


def ratios(m: str) -> dict[str, Column]:
    """The measures that rules may name, from the statistics in column ``m``."""
    words, lines = F.greatest(F.col(f"{m}.n_words"), F.lit(1)), F.greatest(F.col(f"{m}.n_lines"), F.lit(1))
    return {
        "n_words": F.col(f"{m}.n_words"),
        "word_length": F.col(f"{m}.word_chars") / words,
        "symbol_ratio": F.col(f"{m}.n_symbols") / words,
        "stop_word_ratio": F.col(f"{m}.n_stop_words") / words,
        "dup_line_ratio": F.col(f"{m}.n_dup_lines") / lines,
    }


def verdict(m: str, rules: Sequence[Rule] = RULES) -> Column:
    """True if the statistics in column ``m`` pass every rule."""
    known, passed = ratios(m), F.lit(True)
    for rule in rules:
        if rule.low is not None:
            passed = passed & (known[rule.measure] >= rule.low)
        if rule.high is not None:
            passed = passed & (known[rule.measure] <= rule.high)
    return passed


def judge(df: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES,
          min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT,
          name: str = "quality") -> DataFrame:
    """Adds column ``name``: the statistics, ``base_failed`` and ``kept``.

    A text fails at once with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of its words in repeated three-word runs;
    the others are kept if they pass ``rules``.  Null and empty texts fail.
    An existing column of that name is replaced; all rows and other columns stay.
    """
    failed = ((F.col("_m.n_words") < min_words)
              | (100 * F.col("_m.n_repeat_words") > max_repeat_percent * F.col("_m.n_words")))
    return (df.withColumn("_m", measures(F.col(text)))
            .withColumn(name, F.struct("_m.*", failed.alias("base_failed"),
                                       (~failed & verdict("_m", rules)).alias("kept")))
            .drop("_m"))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = judge(documents(spark, data_dir, "doc_id", "text"))
    return judged.select("doc_id", *[F.col(f"quality.{c}") for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines")])
