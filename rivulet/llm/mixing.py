"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled and laid end to end, and its words cut
into blocks of equal size.  The golden-ratio sequence, mapped through the
cumulative weights, names a source for every slot of the mix; the n-th slot
of a source takes its n-th block.  Every stretch of the mix thus holds the
sources close to their weights.  A source whose target exceeds its size
starts again from its first document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.running import bucket_count, total_before
from rivulet.llm.words import cut_lineage, documents, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 1000
GOLDEN = 0.6180339887498949


def targets(sizes: Sequence[int], weights: Sequence[float], total: float,
            most: float = MAX_REPEATS) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size.

    What a source cannot take is shared among the others by weight, until
    none is above its limit.
    """
    out, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = float(total)
    while open_ and left > 0:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= most * sizes[i]}
        if not full:
            for i in open_:
                out[i] = weights[i] * unit
            break
        for i in full:
            out[i] = float(most * sizes[i])
            left -= out[i]
        open_ -= full
    return out


def schedule(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    """One row per slot of the mix: ``slot``, source number ``_s``, its ``block``.

    Source i gets exactly ``blocks[i]`` slots.  Over a whole mix the sequence
    misses a quota by a few slots; the surplus slots are passed, in order, to
    the sources that lack them.
    """
    slots = sum(blocks)
    if not slots:
        return spark.range(0).select(F.col("id").alias("slot"), F.lit(0).alias("_s"),
                                     F.col("id").alias("block"))
    ends, upto = [], 0
    for n in blocks:
        upto += n
        ends.append(upto / slots)
    last = max(i for i, n in enumerate(blocks) if n)
    point = F.pmod(F.col("id") * F.lit(GOLDEN), F.lit(1.0))
    source = F.least(F.size(F.filter(F.lit(ends), lambda e: e <= F.col("_x"))), F.lit(last))
    quota = F.lit([int(n) for n in blocks])
    drawn = (spark.range(slots).withColumn("_x", point).withColumn("_s", source)
             .select(F.col("id").alias("slot"), "_s"))
    buckets = bucket_count(slots)
    drawn = drawn.withColumn("_cut", F.floor(F.col("slot") * buckets / slots))
    ranked = cut_lineage(total_before(drawn, "_s", "_cut", ["slot"], F.lit(1), "block").drop("_cut"))
    given = {r["_s"]: r["n"] for r in ranked.groupBy("_s").agg(F.count("*").alias("n")).collect()}
    lacking = [(i, k) for i, n in enumerate(blocks) for k in range(given.get(i, 0), n)]
    kept = ranked.filter(F.col("block") < F.get(quota, F.col("_s")))
    if not lacking:
        return kept
    surplus = sorted(r["slot"] for r in ranked.filter(
        F.col("block") >= F.get(quota, F.col("_s"))).select("slot").collect())
    passed = spark.createDataFrame([(s, i, k) for s, (i, k) in zip(surplus, lacking, strict=True)],
                                   "slot long, _s int, block long")
    return kept.unionByName(passed)


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = WEIGHTS, share: float = SHARE,
        most: float = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix and its documents.

    Returns ``pieces`` (slot, source number ``_s``, key, ``lap``, ``start``,
    ``words``: which words of a document a slot takes, and on which pass
    through the source) and ``sized`` (key, source, ``size`` in words, ``_row``,
    ``source_size``, ``target``).

    Sources are ordered by code point, null last, and weighted by ``weights``
    in turn.  Documents without words are in no piece.  One row per source
    goes through the driver, and the few slots passed on between sources.
    """
    spark = df.sparkSession
    sized = cut_lineage(df.select(F.col(key), F.col(source).alias("source"),
                                  word_count(F.col(text)).alias("size"),
                                  F.xxhash64(F.col(key), F.lit("mix")).alias("_order"))
                        .withColumn("_row", F.monotonically_increasing_id()))
    totals = sorted(((r["source"], r["n"], r["docs"]) for r in sized.groupBy("source").agg(
        F.sum("size").alias("n"), F.count("*").alias("docs")).collect()),
        key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [n for _, n, _ in totals]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                     share * sum(sizes), most)
    quotas = [round(x) for x in wanted]
    info = spark.createDataFrame(
        [(i, name, n, want, quota) for i, ((name, n, _), want, quota)
         in enumerate(zip(totals, wanted, quotas, strict=True))],
        "_s int, _name string, source_size long, target double, _quota long")
    sized = (sized.join(info, F.col("source").eqNullSafe(F.col("_name"))).drop("_name"))
    buckets = bucket_count(max((docs for *_, docs in totals), default=0))
    placed = total_before(sized.withColumn("_cut", F.pmod("_order", F.lit(buckets))),
                          "_s", "_cut", ["_order", key, "_row"], F.col("size"), "_at")
    return _pieces(placed, key, schedule(spark, [-(-q // block_words) for q in quotas]),
                   int(-(-most // 1)), block_words), sized


def _pieces(placed: DataFrame, key: str, slots: DataFrame, laps: int, block_words: int) -> DataFrame:
    """Joins the words of each document, lap by lap, with the slots that take their blocks."""
    begin = F.col("_at") + F.col("lap") * F.col("source_size")
    low = F.greatest(F.col("_begin"), F.col("block") * block_words)
    high = F.least(F.col("_begin") + F.col("size"), (F.col("block") + 1) * block_words, F.col("_quota"))
    return (placed.filter("size > 0")
            .withColumn("lap", F.explode(F.lit(list(range(laps)))))
            .withColumn("_begin", begin).filter("_begin < _quota")
            .withColumn("block", F.explode(F.sequence(
                F.floor(F.col("_begin") / block_words),
                F.floor((F.col("_begin") + F.col("size") - 1) / block_words))))
            .join(slots, ["_s", "block"])
            .select("slot", "_s", key, "_row", "lap", (low - F.col("_begin")).alias("start"),
                    (high - low).alias("words"))
            .filter("words > 0"))


def mixed(df: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``df`` as the mix takes them: once for each pass that takes a row's first word.

    Options are those of ``mix``.  Keys are unique; texts without words are left out.
    """
    pieces, _ = mix(df, key=key, **options)
    return df.join(pieces.filter("start = 0").select(key), key).select(df.columns)


def mixed_document_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    pieces, sized = mix(documents(spark, data_dir, "doc_id", "text", "source"))
    taken = pieces.groupBy("_row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "_row", "left").select(
        "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
