"""Metrics over a stream of text lines ``(ts, line)``.

Word counts per tumbling window or since the start, line counts and
integer sums per sliding window, and counts of tokens containing a needle
such as ``ERROR``.  Every function works on a table and on a stream (sliding
windows of a stream need a watermark and append mode; without one, keep the
panes and add them up when reading).  The gap-free (dense) series are built on
tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.columns import parse_int
from rivulet.functions.text import filter_contains, token_array
from rivulet.operators.ordered import previous_by_key, running_max_before
from rivulet.operators.windows import (duration_seconds, expand_series, last_window_start, pane_totals,
                                       slide_panes, windowed)

SIZE = "10 seconds"
SLIDE = "2 seconds"


def tokens(lines: DataFrame, keep_empty: bool = True, ts: str = "ts") -> DataFrame:
    """One row per token with the line's timestamp; empty tokens kept by default."""
    return lines.select(ts, F.explode(token_array("line", keep_empty)).alias("word"))


def tumbling_word_counts(lines: DataFrame, size: str = SIZE, ts: str = "ts") -> DataFrame:
    """Occurrences per (tumbling window, word), empty tokens included."""
    return windowed(tokens(lines, ts=ts), ts, size, by=["word"])


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Occurrences of every word since the start, empty tokens included."""
    toks = lines.select(F.explode(token_array("line", keep_empty=True)).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def line_panes(lines: DataFrame, size: str = SIZE, slide: str = SLIDE, ts: str = "ts") -> DataFrame:
    """Lines per pane of the sliding windows."""
    return pane_totals(lines.select(ts), ts, size, slide)


def number_panes(lines: DataFrame, size: str = SIZE, slide: str = SLIDE, ts: str = "ts") -> DataFrame:
    """Sum and number of integer lines per pane; other lines skipped."""
    numbers = lines.select(ts, parse_int("line").alias("n")).filter(F.col("n").isNotNull())
    return pane_totals(numbers, ts, size, slide, aggs=[F.sum("n").alias("total"), F.count(F.lit(1)).alias("lines")])


def token_panes(lines: DataFrame, needle: str = "ERROR", size: str = SIZE, slide: str = SLIDE,
                ts: str = "ts") -> DataFrame:
    """Count of each distinct token containing ``needle`` per pane."""
    return pane_totals(filter_contains(tokens(lines, ts=ts), "word", needle), ts, size, slide, by=["word"])


def sliding_line_counts(lines: DataFrame, size: str = SIZE, slide: str = SLIDE,
                        ts: str = "ts") -> DataFrame:
    """Lines per sliding window; windows without lines are absent."""
    return slide_panes(line_panes(lines, size, slide, ts), size, slide)


def sliding_number_sums(lines: DataFrame, size: str = SIZE, slide: str = SLIDE,
                        ts: str = "ts") -> DataFrame:
    """Sum and number of integer lines per sliding window; other lines skipped."""
    return slide_panes(number_panes(lines, size, slide, ts), size, slide)


def sliding_token_counts(lines: DataFrame, needle: str = "ERROR", size: str = SIZE,
                         slide: str = SLIDE, ts: str = "ts") -> DataFrame:
    """Count of each distinct token containing ``needle`` per sliding window."""
    return slide_panes(token_panes(lines, needle, size, slide, ts), size, slide, by=["word"])


def _first_window_start(ts: Column, size: str, slide: str) -> Column:
    """Start of the earliest sliding window that holds ``ts``."""
    reach = duration_seconds(size) - duration_seconds(slide)
    return last_window_start(ts, slide) - F.expr(f"INTERVAL {reach} SECONDS")


def dense_line_counts(lines: DataFrame, size: str = SIZE, slide: str = SLIDE,
                      ts: str = "ts") -> DataFrame:
    """Sliding line counts as a gap-free series from the first to the last
    non-empty window, empty windows counted 0.

    The series bounds come from the smallest and largest timestamp (a narrow
    aggregate), not from a second pass over the sliding windows.
    """
    sparse = sliding_line_counts(lines, size, slide, ts)
    bounds = lines.agg(_first_window_start(F.min(ts), size, slide).alias("first"),
                       last_window_start(F.max(ts), slide).alias("last"))
    grid = expand_series(bounds, "first", "last", slide, "window_start")
    filled = grid.join(sparse, "window_start", "left")
    return filled.select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_end"),
        F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"))


def dense_token_counts(lines: DataFrame, needle: str = "ERROR", size: str = SIZE,
                       slide: str = SLIDE, ts: str = "ts") -> DataFrame:
    """Per token containing ``needle``: every window from its first occurrence
    to the last window holding any line, zeros filled."""
    hits = tokens(lines, ts=ts).filter(F.col("word").contains(needle))
    sparse = slide_panes(pane_totals(hits, ts, size, slide, by=["word"]), size, slide, by=["word"])
    firsts = hits.groupBy("word").agg(_first_window_start(F.min(ts), size, slide).alias("first"))
    last = lines.agg(last_window_start(F.max(ts), slide).alias("last"))
    spans = firsts.withColumn("last", last.scalar())
    grid = expand_series(spans, "first", "last", slide, "window_start", keep=["word"])
    filled = grid.join(sparse, ["word", "window_start"], "left")
    return filled.select(
        "window_start", (F.col("window_start") + F.expr(f"INTERVAL {size}")).alias("window_end"),
        "word", F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"))


def error_stretches(lines: DataFrame, needle: str, quiet: str, ts: str = "ts") -> DataFrame:
    """Lines containing ``needle``, summed up per stretch of ``quiet``.

    Two lines of one stretch are always less than ``quiet`` apart, so they
    belong to one incident whatever else arrives.
    """
    found = F.filter(F.split("line", " ", -1), lambda token: token.contains(needle))
    hits = lines.filter(F.col("line").contains(needle)).select(ts, found.alias("found"))
    return hits.groupBy(last_window_start(F.col(ts), quiet).alias("stretch")).agg(
        F.min(ts).alias("first_error"), F.max(ts).alias("last_error"), F.count(F.lit(1)).alias("error_lines"),
        F.array_distinct(F.flatten(F.collect_set("found"))).alias("tokens"))


def incidents(stretches: DataFrame, quiet: str, bucket_seconds: int = 86_400) -> DataFrame:
    """Join stretches of errors that follow each other in less than ``quiet``."""
    marked = previous_by_key(stretches, [], ["first_error"], ["last_error"])
    follows = F.col("first_error") < F.col("prev_last_error") + F.expr(f"INTERVAL {quiet}")
    starts = marked.withColumn("_start", F.when(~F.coalesce(follows, F.lit(False)), F.col("first_error")))
    named = running_max_before(starts, ["first_error"], "_start", "_incident", bucket_seconds)
    return named.groupBy("_incident").agg(
        F.min("first_error").alias("first_error"), F.max("last_error").alias("last_error"),
        F.sum("error_lines").alias("error_lines"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("tokens")))).alias("tokens")).drop("_incident")
