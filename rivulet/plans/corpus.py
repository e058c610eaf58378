"""Word statistics of the books in ``book_lines`` (book, line_no, line).

Every book is its own corpus.  Tokens are the pieces of a line between
single spaces, empty pieces dropped, compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators import corpus as C
from rivulet.sources.tables import read_table

TOKENS_SQL = """
WITH tokens AS (SELECT book, unnest(string_split(line, ' ')) AS word FROM book_lines)
"""

# Exact word counts per book.
CORPUS_WORD_COUNTS_SQL = TOKENS_SQL + """
SELECT book, word, count(*)::BIGINT AS count FROM tokens WHERE word <> '' GROUP BY book, word
"""

# Token total and vocabulary per book, books with only empty lines included.
CORPUS_SIZE_SUMMARY_SQL = TOKENS_SQL + """
SELECT b.book, coalesce(s.token_total, 0)::BIGINT AS token_total,
       coalesce(s.vocabulary, 0)::BIGINT AS vocabulary
FROM (SELECT DISTINCT book FROM book_lines) b
LEFT JOIN (SELECT book, count(*) AS token_total, count(DISTINCT word) AS vocabulary
           FROM tokens WHERE word <> '' GROUP BY book) s USING (book)
"""

# count / token_total per (book, word).
WORD_PROBABILITIES_SQL = TOKENS_SQL + """
, counts AS (SELECT book, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY book, word)
SELECT book, word, count::BIGINT AS count,
       count / sum(count) OVER (PARTITION BY book) AS probability
FROM counts
"""

# Ten most frequent words per book with probability, token total and vocabulary.
CORPUS_WORD_REPORT_SQL = TOKENS_SQL + """
, counts AS (SELECT book, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY book, word)
, sizes AS (SELECT book, sum(count) AS token_total, count(*) AS vocabulary FROM counts GROUP BY book)
, ranked AS (SELECT book, word, count,
                    row_number() OVER (PARTITION BY book ORDER BY count DESC, word ASC) AS rank
             FROM counts)
SELECT r.book, r.rank::INTEGER AS rank, r.word, r.count::BIGINT AS count,
       r.count / s.token_total AS probability, s.token_total::BIGINT AS token_total,
       s.vocabulary::BIGINT AS vocabulary
FROM ranked r JOIN sizes s USING (book) WHERE r.rank <= 10
"""

# Ten most frequent words over all books.
TOP_WORDS_ALL_BOOKS_SQL = TOKENS_SQL + """
, counts AS (SELECT word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY word)
, ranked AS (SELECT word, count, row_number() OVER (ORDER BY count DESC, word ASC) AS rank,
                    count / sum(count) OVER () AS probability FROM counts)
SELECT rank::INTEGER AS rank, word, count::BIGINT AS count, probability FROM ranked WHERE rank <= 10
"""

# First three lines of every book.
CORPUS_FIRST_LINES_SQL = """
SELECT book, line_no, line FROM (
  SELECT book, line_no, line, row_number() OVER (PARTITION BY book ORDER BY line_no) AS rn
  FROM book_lines) WHERE rn <= 3
"""

# Both books' counts and probabilities per word, for the first two books by name.
CORPUS_PAIR_COMPARISON_SQL = TOKENS_SQL + """
, names AS (SELECT book, row_number() OVER (ORDER BY book) AS pos FROM (SELECT DISTINCT book FROM book_lines))
, probs AS (SELECT t.book, word, count(*) AS count FROM tokens t WHERE word <> '' GROUP BY t.book, word)
, p AS (SELECT book, word, count, count / sum(count) OVER (PARTITION BY book) AS prob FROM probs)
, a AS (SELECT word, count, prob FROM p WHERE book = (SELECT book FROM names WHERE pos = 1))
, b AS (SELECT word, count, prob FROM p WHERE book = (SELECT book FROM names WHERE pos = 2))
SELECT coalesce(a.word, b.word) AS word, coalesce(a.count, 0)::BIGINT AS count_a,
       coalesce(b.count, 0)::BIGINT AS count_b, coalesce(a.prob, 0.0) AS prob_a,
       coalesce(b.prob, 0.0) AS prob_b, coalesce(a.prob, 0.0) - coalesce(b.prob, 0.0) AS prob_diff
FROM a FULL OUTER JOIN b ON a.word = b.word
"""


def book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_lines", ["book", "line_no", "line"])


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word in every book."""
    return C.word_counts(book_lines(spark, data_dir).select("book", "line"))


def corpus_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token total and vocabulary per book, 0 for books with only empty lines."""
    occ = C.token_occurrences(book_lines(spark, data_dir).select("book", "line"))
    return C.corpus_sizes(occ)


def word_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative frequency of every word within its book."""
    counts = C.word_counts(book_lines(spark, data_dir).select("book", "line"))
    return C.word_probabilities(counts, C.word_totals(counts))


def word_report(lines: DataFrame, k: int = 10, by: str = "book") -> DataFrame:
    """Top ``k`` words per corpus with probability, token total and vocabulary."""
    counts = C.word_counts(lines, by)
    top = C.top_word_probabilities(counts, C.word_totals(counts, by), k, by, extra=["vocabulary"])
    return top.select(by, F.col("rank").cast("int").alias("rank"), "word", "count",
                      "probability", "token_total", "vocabulary")


def corpus_word_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every book: its ten most frequent words, their probabilities, and
    the book's token total and vocabulary size."""
    return word_report(book_lines(spark, data_dir).select("book", "line"), k)


def top_words_all_books(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The most frequent words over all books together."""
    lines = book_lines(spark, data_dir).select("line")
    counts = C.word_counts(lines, by=())
    top = C.top_words(counts, k, by=())
    grand = counts.agg(F.sum("count").alias("_all"))
    return top.withColumn("_all", grand.scalar()).select(F.col("rank").cast("int").alias("rank"), "word", "count",
                         (F.col("count") / F.col("_all")).alias("probability"))


def corpus_first_lines(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` lines of every book, empty lines included."""
    return C.head(book_lines(spark, data_dir), n, "book", ["line_no"])


def corpus_pair_comparison(spark: SparkSession, data_dir: str, book_a: str | None = None,
                           book_b: str | None = None) -> DataFrame:
    """Word usage of two books side by side; defaults to the first two book names."""
    lines = book_lines(spark, data_dir).select("book", "line")
    if book_a is None or book_b is None:
        names = [r.book for r in lines.select("book").distinct().orderBy("book").limit(2).collect()]
        if len(names) < 2:
            raise ValueError("book_lines holds fewer than two books")
        book_a = book_a or names[0]
        book_b = book_b or names[1]
    pair = lines.filter(F.col("book").isin(book_a, book_b))
    return C.compare_corpora(C.word_counts(pair), book_a, book_b)


def approx_vocabulary_size(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct words per book from mergeable sketches."""
    return C.approx_vocabulary(book_lines(spark, data_dir).select("book", "line"), rsd=rsd)


# Ten words per book with the greatest frequency there times rarity among the books.
BOOK_KEY_TERMS_SQL = TOKENS_SQL + """
, counts AS (SELECT book, word, count(*) AS count FROM tokens WHERE word <> '' GROUP BY book, word)
, spread AS (SELECT *, count(*) OVER (PARTITION BY word) AS books,
                    count / sum(count) OVER (PARTITION BY book) AS probability FROM counts)
, n AS (SELECT count(DISTINCT book) AS n FROM counts)
, scored AS (SELECT book, word, count, books, round(probability * ln(n / books), 12) AS score
             FROM spread, n WHERE books < n)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY book ORDER BY score DESC, word) AS rank FROM scored)
SELECT book, rank::INTEGER AS rank, word, count::BIGINT AS count, books::BIGINT AS books, score
FROM ranked WHERE rank <= 10
"""


def book_key_terms(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each book apart: frequent in it, rare in the others."""
    counts = C.word_counts(book_lines(spark, data_dir).select("book", "line"))
    return C.key_terms(counts, C.word_totals(counts), k)
