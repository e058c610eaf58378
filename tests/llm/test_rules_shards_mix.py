"""Quality rules, sharding and mixing against plain-Python versions on made-up rows."""

import zlib
from collections import Counter, defaultdict

import pytest

from rivulet.llm import mixing, quality_rules, shards
from tests.llm.rows import documents, made_up_texts, saved, words


@pytest.fixture(scope="module")
def texts():
    return made_up_texts(vocabulary=12)


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    return saved(documents(spark, texts), tmp_path_factory.mktemp("docs"))


def measured(text):
    text = text or ""
    w = words(text)
    runs = defaultdict(list)
    for i in range(len(w) - 2):
        runs[tuple(w[i:i + 3])].append(i)
    covered = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_rule_measures(spark, texts, folder):
    got = {r.doc_id: r for r in quality_rules.quality_rule_report(spark, folder).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = measured(text)
        assert tuple(got[i])[1:6] == want, text
        failed = want[0] < 50 or 100 * want[4] > 50 * want[0]
        assert got[i].base_failed == failed
        assert not (failed and got[i].kept)
    assert any(r.kept for r in got.values())


def test_rules_on_an_empty_table_keep_other_columns(spark):
    judged = quality_rules.judge(documents(spark, ["x"]).limit(0), name="shard")
    assert judged.count() == 0 and judged.schema["shard"].dataType.typeName() == "struct"


def test_shards_are_even_gapless_and_grow_into_the_new_one(spark, folder, texts):
    rows = shards.document_shards(spark, folder).collect()
    assert len(rows) == len(texts)
    by = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 8)
        by[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in by.values())


def test_shard_weights_and_ties(spark):
    keys = spark.range(40_000)
    tree = [shards.Shard(0, 0, 0, 1.0), shards.Shard(0, 1, 1, 2.0), shards.Shard(1, 2, 2, 1.0)]
    got = Counter(r[0] for r in keys.select(shards.shard_of(keys.id, tree)).collect())
    assert [round(got[i] / 40_000, 1) for i in range(3)] == [0.2, 0.5, 0.2] or \
        all(abs(got[i] / 40_000 - w) < 0.02 for i, w in enumerate((0.25, 0.5, 0.25)))
    repeated = documents(spark, ["a", None]).unionAll(documents(spark, ["a", None]))
    assert sorted(r.slot for r in shards.assign(repeated, tree=shards.layout(1)).collect()) == [0, 1, 2, 3]
    assert shards.assign(repeated.limit(0)).count() == 0


def test_targets_share_out_what_full_sources_cannot_take():
    assert mixing.targets([10, 100, 100], [3, 1, 2], 315) == pytest.approx([20, 295 / 3, 590 / 3])
    assert mixing.targets([0, 5], [1, 1], 7.5) == pytest.approx([0, 7.5])
    assert mixing.targets([], [], 0) == []


def test_mix_meets_targets(spark, folder, texts):
    rows = mixing.mixed_document_shares(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sums, want = Counter(), {}
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"]
        source = (None, "a", "b", "é")[r.doc_id % 4]
        sums[source] += r.taken
        want[source] = r.target
    assert all(abs(sums[s] - want[s]) <= 1 for s in want)
    assert rows and {tuple(r) for r in rows} == {
        tuple(r) for r in mixing.mixed_document_shares(spark, folder).collect()}


def test_schedule_spreads_sources_evenly(spark):
    rows = mixing.schedule(spark, [300, 0, 100, 200]).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(600))
    assert Counter(r["_s"] for r in rows) == {0: 300, 2: 100, 3: 200}
    half = Counter(r["_s"] for r in rows[:300])
    assert abs(half[0] - 150) <= 6 and abs(half[2] - 50) <= 6
    for s, n in ((0, 300), (2, 100), (3, 200)):
        assert sorted(r.block for r in rows if r["_s"] == s) == list(range(n))


def test_mix_of_nothing(spark):
    pieces, sized = mixing.mix(documents(spark, ["a"]).limit(0))
    assert pieces.count() == 0 and sized.count() == 0
    pieces, sized = mixing.mix(documents(spark, [None, "", None]))
    assert pieces.count() == 0 and sized.count() == 3
