"""Physical plans: pruned scans, pushed filters, no Cartesian products."""

from rivulet.plans import corpus, digits, keyed, rides


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(corpus.corpus_word_counts(spark, sf0001))
    assert "ReadSchema: struct<book:string,line:string>" in text


def test_bag_filter_reaches_the_scan(spark, sf0001):
    text = plan(digits.digit_bag_union(spark, sf0001))
    assert "PushedFilters: [IsNotNull(bag), EqualTo(bag,left)]" in text


def test_reconciliation_reads_each_topic_once(spark, sf0001):
    assert plan(rides.fare_reconciliation(spark, sf0001)).count("FileScan parquet") == 2


def test_history_exchanges_each_version_once(spark, sf0001):
    text = plan(keyed.keyed_table_history(spark, sf0001))
    # Replays of a write meet by write_id, then all versions of a key by uuid.
    assert text.count("Exchange ") == 2 and "Join" not in text
    cut = plan(keyed.keyed_table_history(spark, sf0001, range_rows=1))
    assert "SortMergeJoin" not in cut and "ShuffledHashJoin" not in cut
