"""Hand-worked cases for tokens, corpus statistics and numeric profiles."""

import random

import pytest
from pyspark.sql import functions as F

from rivulet.functions.columns import parse_int
from rivulet.functions.text import track_keywords
from rivulet.operators import corpus as C
from rivulet.operators import distribution as D
from rivulet.operators import lines as L
from rivulet.operators import setops, stats, windows
from rivulet.plans.corpus import word_report
from rivulet.sources.tables import random_int_table


@pytest.fixture
def tiny_lines(spark):
    return spark.createDataFrame(
        [("b1", "the cat  the"), ("b1", "The cat."), ("b1", ""), ("b2", ""), ("b2", "  ")],
        "book string, line string")


def test_word_counts_keep_case_and_punctuation(tiny_lines):
    got = {(r.book, r.word): r["count"] for r in C.word_counts(tiny_lines).collect()}
    assert got == {("b1", "the"): 2, ("b1", "cat"): 1, ("b1", "The"): 1, ("b1", "cat."): 1}


def test_sizes_include_books_without_tokens(tiny_lines):
    sizes = {r.book: (r.token_total, r.vocabulary)
             for r in C.corpus_sizes(C.token_occurrences(tiny_lines)).collect()}
    assert sizes == {"b1": (5, 4), "b2": (0, 0)}


def test_report_probability_and_rank_ties(tiny_lines):
    rows = word_report(tiny_lines, k=3).orderBy("rank").collect()
    assert [(r["rank"], r.word, r["count"]) for r in rows] == [(1, "the", 2), (2, "The", 1),
                                                              (3, "cat", 1)]
    assert rows[0].probability == pytest.approx(0.4)
    assert {r.book for r in rows} == {"b1"}


def test_probabilities_sum_to_one(tiny_lines):
    occ = C.token_occurrences(tiny_lines)
    probs = C.word_probabilities(occ.filter("word is not null"), C.corpus_sizes(occ))
    assert probs.groupBy("book").agg(F.sum("probability").alias("p")).first().p == \
        pytest.approx(1.0)


def test_stream_tokens_keep_empty_pieces(tiny_lines):
    got = {r.word: r["count"] for r in L.running_word_counts(tiny_lines).collect()}
    # "the cat  the" -> one empty piece; "" -> one; "  " -> three.
    assert got[""] == 1 + 1 + 1 + 3
    assert got["the"] == 2


def test_compare_corpora_is_antisymmetric(tiny_lines, spark):
    lines = tiny_lines.unionByName(spark.createDataFrame([("b2", "the dog")], "book string, line string"))
    counts = C.word_counts(lines)
    ab = {r.word: r for r in C.compare_corpora(counts, "b1", "b2").collect()}
    ba = {r.word: r for r in C.compare_corpora(counts, "b2", "b1").collect()}
    assert set(ab) == {"the", "cat", "The", "cat.", "dog"}
    for w in ab:
        assert ab[w].prob_diff == pytest.approx(-ba[w].prob_diff)
        assert (ab[w].count_a, ab[w].count_b) == (ba[w].count_b, ba[w].count_a)
    assert ab["dog"].count_a == 0 and ab["dog"].prob_b == pytest.approx(0.5)


def test_head_keeps_first_lines_per_group(spark):
    df = spark.createDataFrame([("a", i, f"l{i}") for i in range(5, 0, -1)] + [("b", 9, "x")],
                               "book string, line_no long, line string")
    got = sorted((r.book, r.line_no) for r in C.head(df, 3).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 9)]


def test_summary_stats_case(spark):
    df = spark.createDataFrame([(v,) for v in [3, 1, 4, 1, 5, 9, 2, 6]], "x long")
    r = stats.summary_stats(df, "x").first()
    assert (r.n, r.distinct_values, r.total, r["min"], r["max"]) == (8, 7, 31, 1, 9)
    assert r.mean == pytest.approx(3.875)
    assert r.stdev_pop == pytest.approx(2.570870, abs=1e-6)


def test_summary_stats_empty(spark):
    r = stats.summary_stats(spark.createDataFrame([], "x long"), "x").first()
    assert (r.n, r.distinct_values, r.total) == (0, 0, 0)
    assert r.mean is None and r.stdev_pop is None and r["min"] is None


def test_pairs_flags_and_groups(spark):
    from rivulet.functions import columns as P
    df = spark.createDataFrame([(1, 2), (1, 4), (3, 3), (5, 0)], "a long, b long")
    d = P.with_difference(df, "a", "b", "c")
    pos = [r.flag for r in P.with_sign_flag(d, "c").orderBy("a", "b").collect()]
    neg = [r.flag for r in P.with_sign_flag(d, "c", sign="negative").orderBy("a", "b").collect()]
    assert pos == [False, False, False, True]
    assert neg == [True, True, False, False]
    g = {r.a: (r.mean_b, r.min_b, r.max_b) for r in stats.grouped_stats(df, "a", "b").collect()}
    assert g == {1: (3.0, 2, 4), 3: (3.0, 3, 3), 5: (0.0, 0, 0)}


def test_union_all_keeps_repeats(spark):
    left = spark.createDataFrame([(1,), (1,), (2,)], "value long")
    right = spark.createDataFrame([(1,), (3,), (4,), (4,)], "value long")
    assert sorted(r.value for r in setops.union_all(left, right).collect()) == [1, 1, 1, 2, 3, 4, 4]


def test_parse_int_rules(spark):
    cases = {"5": 5, "-2": -2, " 7": 7, "+4": 4, "-0": 0, "x": None, "": None, "3.5": None,
             "７": None, "12 13": None, "99999999999999999999": None,
             "9223372036854775807": 9223372036854775807, "\t8\r": 8}
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.n for r in df.select("line", parse_int("line").alias("n")).collect()}
    assert got == cases


def test_random_int_table_is_stable_across_partitionings(spark):
    a = random_int_table(spark, 1000, ["x", "y"], 0, 10, seed=3, partitions=2)
    b = random_int_table(spark, 1000, ["x", "y"], 0, 10, seed=3, partitions=7)
    assert sorted(a.collect()) == sorted(b.collect())
    r = a.agg(F.min("x"), F.max("x"), F.count("*")).first()
    assert r[0] >= 0 and r[1] <= 9 and r[2] == 1000


@pytest.mark.parametrize("strategy", ["random", "round_robin", "by_key"])
def test_distribute_keeps_every_row(spark, strategy):
    df = random_int_table(spark, 500, ["a"], 0, 7, seed=1).withColumn(
        "pair_id", F.monotonically_increasing_id())
    out = D.distribute(df, 5, strategy, key="a", id_col="pair_id")
    rows = out.collect()
    assert len(rows) == 500 and len({r.pair_id for r in rows}) == 500
    assert all(0 <= r.partition_id < 5 for r in rows)
    if strategy == "by_key":
        per_key = {}
        for r in rows:
            per_key.setdefault(r.a, set()).add(r.partition_id)
        assert all(len(v) == 1 for v in per_key.values())


def test_partition_profile_sums_to_rows(spark):
    df = spark.range(1003)
    prof = D.partition_profile(df, 4).collect()
    assert sum(r.rows for r in prof) == 1003 and len(prof) <= 4


def test_approx_vocabulary_within_ten_percent(spark, sf001):
    from rivulet.plans.corpus import approx_vocabulary_size, corpus_size_summary
    exact = {r.book: r.vocabulary for r in corpus_size_summary(spark, sf001).collect()}
    for r in approx_vocabulary_size(spark, sf001).collect():
        assert abs(r.vocabulary_estimate - exact[r.book]) <= 0.1 * exact[r.book]


def test_panes_hold_each_row_once_and_add_up_to_windows(spark):
    """Also when the window is no multiple of the slide; the rows are made up."""
    rows = spark.range(500).select(F.timestamp_micros(F.col("id") * 777_000).alias("ts"), (F.col("id") % 3).alias("k"))
    for size, slide in (("10 seconds", "2 seconds"), ("9 seconds", "6 seconds")):
        panes = windows.pane_totals(rows, "ts", size, slide, ["k"])
        assert panes.agg(F.sum("count")).first()[0] == 500
        got = windows.slide_panes(panes, size, slide, ["k"])
        want = windows.windowed(rows, "ts", size, slide, ["k"])
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_many_tracked_terms_match_like_a_plain_search(spark):
    """Ten thousand made-up terms, some inside others, over texts with odd letters, blanks and no text at all."""
    rnd = random.Random(5)
    terms = ["".join(rnd.choice("abcdeÉß") for _ in range(rnd.randrange(5, 9))) for _ in range(10_000)] + ["ΟΔΟΣ x", "İz"]
    texts = ["".join(rnd.choice("abcdeéßAB ") for _ in range(rnd.randrange(0, 60))) for _ in range(500)]
    texts += ["", None, "οδος X", "an İZ here", "\U0001F600" + terms[0].upper().replace("SS", "ß"), terms[1] * 50_000]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i for r in track_keywords(df, "t", terms).collect()}
    assert got == {i for i, t in enumerate(texts) if t is not None and any(w.lower() in t.lower() for w in terms)}
    assert 20 < len(got) < 480
    assert track_keywords(df, "t", [*terms, ""]).count() == len(texts) - 1
    assert track_keywords(df, "t", []).count() == 0
