"""Word statistics over text corpora.

A corpus is any grouping of lines (a book, a source).  Counting is a
``groupBy(corpus, word)`` whose partial aggregation runs before the
shuffle, so a corpus holding a large share of all lines costs no more than
many small ones.  Per-corpus totals are tiny (one row per corpus) and are
joined back by the adaptive planner, which broadcasts them once their
actual size is known.  Ranking keeps ``row_number() <= k`` per corpus,
which Spark turns into a per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import token_array


def _by(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def token_occurrences(lines: DataFrame, by: str | Sequence[str] = ("book",),
                      line: str = "line") -> DataFrame:
    """Counts per (corpus, word), plus a NULL-word row for corpora with token-less lines.

    The NULL-word rows keep corpora whose lines are all empty visible to
    :func:`corpus_sizes`; :func:`word_counts` drops them.
    """
    by = _by(by)
    tokens = lines.select(*by, F.explode_outer(token_array(line)).alias("word"))
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def word_counts(lines: DataFrame, by: str | Sequence[str] = ("book",),
                line: str = "line") -> DataFrame:
    """Occurrences of every non-empty token per corpus: ``by..., word, count``."""
    return token_occurrences(lines, by, line).filter(F.col("word").isNotNull())


def corpus_sizes(occurrences: DataFrame, by: str | Sequence[str] = ("book",)) -> DataFrame:
    """Per corpus: ``token_total`` and exact ``vocabulary`` (0 when no tokens).

    ``occurrences`` is the output of :func:`token_occurrences`.
    """
    by = _by(by)
    word = F.col("word")
    return occurrences.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(word.isNotNull(), F.col("count"))), F.lit(0)).cast("long")
        .alias("token_total"),
        F.count(word).alias("vocabulary"))


def word_probabilities(counts: DataFrame, totals: DataFrame,
                       by: str | Sequence[str] = ("book",)) -> DataFrame:
    """``count / token_total`` per (corpus, word)."""
    by = _by(by)
    joined = counts.join(totals.select(*by, "token_total"), by)
    return joined.select(*by, "word", "count",
                         (F.col("count") / F.col("token_total")).alias("probability"))


def top_words(counts: DataFrame, k: int = 10, by: str | Sequence[str] = ("book",)) -> DataFrame:
    """The ``k`` most frequent words per corpus, ties by word ascending.

    Adds ``rank`` (1..k, no gaps).  With ``by=()`` the ranking is global
    and runs as a single take-ordered step.
    """
    by = _by(by)
    order = [F.col("count").desc(), F.col("word").asc()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    w = Window.partitionBy(*by).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def compare_corpora(counts: DataFrame, book_a: str, book_b: str,
                    by: str = "book") -> DataFrame:
    """Per word of either corpus: both counts and probabilities (0 when absent)
    and ``prob_diff = prob_a - prob_b``.

    One aggregation by word with per-corpus conditional sums replaces a full
    outer join of the two sides; the two token totals are a two-row table.
    """
    pair = counts.filter(F.col(by).isin(book_a, book_b))
    totals = pair.groupBy(by).agg(F.sum("count").alias("_total"))
    # At most two rows (one per corpus), so broadcasting it is always safe.
    probs = pair.join(F.broadcast(totals), by).withColumn(
        "_p", F.col("count") / F.col("_total"))

    def pick(name: str, col: str, zero):
        return F.coalesce(F.sum(F.when(F.col(by) == F.lit(name), F.col(col))), zero)

    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    out = probs.groupBy("word").agg(
        pick(book_a, "count", zero_l).alias("count_a"), pick(book_b, "count", zero_l).alias("count_b"),
        pick(book_a, "_p", zero_d).alias("prob_a"), pick(book_b, "_p", zero_d).alias("prob_b"))
    return out.withColumn("prob_diff", F.col("prob_a") - F.col("prob_b"))


def head(df: DataFrame, n: int = 3, by: str | Sequence[str] = ("book",),
         order: Sequence[str] = ("line_no",)) -> DataFrame:
    """The first ``n`` rows of every group in ``order`` (all rows if fewer)."""
    by = _by(by)
    if not by:
        return df.orderBy(*order).limit(n)
    w = Window.partitionBy(*by).orderBy(*[F.col(c).asc() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n).drop("_rn"))


def approx_vocabulary(lines: DataFrame, by: str | Sequence[str] = ("book",),
                      line: str = "line", rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct words per corpus with at least one token.

    Each task keeps one small sketch per corpus and only sketches are
    shuffled, so no (corpus, word) pairs ever move.
    """
    by = _by(by)
    tokens = lines.select(*by, F.explode(token_array(line)).alias("word"))
    return tokens.groupBy(*by).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("vocabulary_estimate"))


def top_word_probabilities(counts: DataFrame, totals: DataFrame, k: int = 10,
                           by: str | Sequence[str] = ("book",),
                           extra: Sequence[str] = ()) -> DataFrame:
    """The top ``k`` words per corpus with ``probability = count / token_total``
    and the ``token_total`` itself (plus ``extra`` columns of ``totals``); the
    divisor covers all words of the corpus, not only the top ones."""
    by = _by(by)
    top = top_words(counts, k, by)
    return top.join(totals.select(*by, "token_total", *extra), by).select(
        *by, "rank", "word", "count", (F.col("count") / F.col("token_total")).alias("probability"),
        "token_total", *extra)


def word_totals(counts: DataFrame, by: str | Sequence[str] = ("book",)) -> DataFrame:
    """Token total and vocabulary per corpus that has tokens, from word counts.

    Deriving both from the same counts lets Spark share one shuffle between
    a query's branches.
    """
    return counts.groupBy(*_by(by)).agg(F.sum("count").cast("long").alias("token_total"),
                                        F.count(F.lit(1)).alias("vocabulary"))


def key_terms(counts: DataFrame, totals: DataFrame, k: int = 10, by: str = "book") -> DataFrame:
    """The ``k`` words per corpus with the highest ``score``: the word's probability there
    times the logarithm of all corpora over those that hold it, rounded to 12 places.

    Words found in every corpus are left out; ties go by word ascending.
    """
    probabilities = word_probabilities(counts, totals, by)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("books"))
    corpora = totals.agg(F.count(F.lit(1)).alias("n")).scalar()
    rare = probabilities.join(spread, "word").withColumn("_n", corpora).filter("books < _n")
    scored = rare.withColumn("score", F.round(
        F.col("probability") * F.log(F.col("_n") / F.col("books")), 12))
    w = Window.partitionBy(by).orderBy(F.col("score").desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        by, "rank", "word", "count", "books", "score")
