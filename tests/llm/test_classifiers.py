"""Quality, toxicity and page extraction: held-out accuracy and odd rows."""

import itertools
import math
import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.llm import main_text, quality_model, toxicity
from rivulet.sources.tables import read_table
from tests.llm.rows import documents

ODD = [None, "", " \n ", "x", "a\x00b", "é" * 70_000]


@pytest.mark.parametrize("query,label,folds,least", [
    (quality_model.document_quality, "quality", (3, 1), 0.97), (toxicity.document_toxicity, "toxic", (5, 0), 0.95)])
def test_held_out_accuracy(spark, query, label, folds, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = query(spark, folder).join(read_table(spark, folder, "labels"), "doc_id")
    own = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds[0] == folds[1]
    found = rows.groupBy("held_out", own.alias("own")).agg(
        F.avg((F.col("predicted") == F.col(label)).cast("int")).alias("right"),
        F.min("score"), F.max("score")).collect()
    assert {(r.held_out, r.own) for r in found} == {(True, True), (False, False)}
    assert all(r.right >= least and 0 <= r[3] and r[4] <= 1 for r in found)


def test_odd_texts_get_scores(spark):
    docs = documents(spark, ODD)
    model = quality_model.fit(["good words here", "BAD!! BAD!!"] * 10, [1, 0] * 10)
    rows = quality_model.score(docs, model, name="shard").collect()
    assert len(rows) == len(ODD) and all(0 <= r.shard <= 1 for r in rows)
    assert quality_model.score(docs.limit(0), model).count() == 0
    assert quality_model.score(docs, quality_model.fit([], [])).count() == len(ODD)
    assert [r.score for r in toxicity.score(docs, toxicity.fit([], [])).collect()] == [0.0] * len(ODD)


def test_disguised_terms_and_exceptions():
    # Made-up texts with mild insults, plain and disguised.
    toxic = [f"you {w} word{i}" for i in range(6) for w in ("clown", "moronic", "trash")]
    lexicon = toxicity.fit(toxic + ["fine day today"] * 18, [1] * 18 + [0] * 18)
    terms = toxicity.automaton(lexicon)
    for text in ("a CLOWN!", "cl0wn", "с​lоwn", "m0r0nic"):
        assert toxicity.density(text, terms) > 0, text
    assert toxicity.density("put it in the trash can", terms) == 0
    assert toxicity.density("trash, in the trash can", terms) > 0
    assert toxicity.density("fine day", terms) == 0


def test_held_out_pages():
    model = main_text.fit(main_text.labelled_pages())
    right = total = 0
    for page in main_text.labelled_pages(100, seed=9):
        nodes = main_text.parse(page)
        for node, truth, p in zip(nodes, main_text._states(nodes), main_text.marginals(nodes, model), strict=True):
            total += bool(node.text)
            right += bool(node.text) and (p > 0.5) == truth
    assert right / total > 0.97


def test_marginals_are_exact():
    model = main_text.fit(main_text.labelled_pages(50))
    nodes = main_text.parse("<body><div class=ad>x<p>y.</p></div><article><p>z</p></article>")
    total, on = 0.0, [0.0] * len(nodes)
    for states in itertools.product((0, 1), repeat=len(nodes)):
        if states[0]:
            continue
        weight = math.exp(sum(model.signs.get(s, (0, 0))[x] for n, x in zip(nodes, states, strict=True) for s in n.signs)
                          + sum(model.steps[nodes[n.parent].tag == "body"][states[n.parent]][x] for n, x in zip(nodes[1:], states[1:], strict=True)))
        total += weight
        on = [a + weight * x for a, x in zip(on, states, strict=True)]
    assert main_text.marginals(nodes, model) == pytest.approx([x / total for x in on], abs=1e-9)


def test_page_blocks(spark):
    page = ("<head><title>T</title></head><body><nav><a href=x>menu</a></nav><article><h1>A &amp; b</h1>"
            "<script>if (a<b) '</p>'</script><p>One <b>two\n three<br>four<p>&eacute;&nbsp;5</article>"
            "<div class=comments><p>Nice.</p></div><footer>(c)</footer>")
    pages = spark.createDataFrame([(1, page, "t"), (2, None, "t"), (3, "", None), (4, "<", "t"), (5, "<p", "t")],
                                  "page_id int, html string, text string")
    got = {r.page_id: r.text for r in main_text.main_text(pages).collect()}
    assert got[1] == "A & b\nOne two three four\né 5"
    assert got[2] == got[3] == got[5] == ""
    assert main_text.main_text(pages.limit(0)).count() == 0


def test_pages_without_a_container():
    """Made-up pages whose paragraphs stand in the body itself, or in nothing at all."""
    model = main_text.fit(main_text.labelled_pages())
    text = " ".join(["Some words of a longer text, which goes on for a while."] * 5)
    for page in ("<body><p>{0}</p></body>", "<html><body><h1>A title</h1><p>{0}</p><p>{0}</p></body></html>", "<p>{0}</p>", "{0}"):
        assert text in main_text.extract(page.format(text), model), page
    page = "<button><body><p>{0}</p><p>{0}</p><nav><a>Home</a></nav></body>".format(text)
    assert main_text.extract(page, model) == f"{text}\n{text}"


def test_long_hostile_input_takes_linear_time():
    """Made-up input of half a megabyte each; quadratic work would take minutes."""
    model = main_text.fit(main_text.labelled_pages(50))
    begin = time.process_time()
    for page in ("<div>" * 100_000, "<ul>" + "<div>" * 40_000 + "<li></li>" * 40_000, "<p>x" * 100_000, '<a "' * 100_000):
        main_text.extract(page, model)
    terms = toxicity.automaton(toxicity.Lexicon({" trash": 1.0}, 1.0))
    assert toxicity.density("trash can " * 60_000, terms) == 0
    assert toxicity.density("trash, can", terms) == 0
    assert toxicity.density("trash can trash", terms) > 0
    assert time.process_time() - begin < 30
