"""Event-time windows: tumbling and sliding aggregates, and gap-free series.

Windows are ``[start, start + size)`` with starts at multiples of the
slide from the Unix epoch (UTC); with a 10 s window sliding every 2 s each
row lands in five windows.  The same functions run on tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def windowed(df: DataFrame, ts: str, size: str, slide: str | None = None,
             by: Sequence[str] = (), aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate per window (and ``by`` keys); window flattened to start and end."""
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("count")]
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    grouped = df.groupBy(win.alias("window"), *by).agg(*aggs)
    names = [a for a in grouped.columns if a != "window"]
    return grouped.select(F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), *names)


def pane_totals(df: DataFrame, ts: str, size: str, slide: str, by: Sequence[str] = (),
                aggs: Sequence[Column] | None = None) -> DataFrame:
    """Aggregate per pane: the stretches between all starts and ends of sliding windows.

    Every row belongs to one pane, so none is copied for the windows that
    overlap.  ``pane`` is the pane's last instant; :func:`slide_panes` adds panes
    up to windows, which takes aggregates that add up: counts and sums.
    """
    width = gcd(duration_seconds(size), duration_seconds(slide))
    aggs = list(aggs) if aggs else [F.count(F.lit(1)).alias("count")]
    grouped = df.groupBy(F.window(ts, f"{width} seconds").alias("window"), *by).agg(*aggs)
    return grouped.select(F.window_time("window").alias("pane"), *[c for c in grouped.columns if c != "window"])


def slide_panes(panes: DataFrame, size: str, slide: str, by: Sequence[str] = ()) -> DataFrame:
    """Sliding windows from the totals of their panes; columns as :func:`windowed` gives them."""
    totals = [c for c in panes.columns if c not in ("pane", *by)]
    return windowed(panes, "pane", size, slide, by, [F.sum(c).alias(c) for c in totals])


def duration_seconds(duration: str) -> int:
    """Seconds in a duration such as ``'10 seconds'`` or ``'1 hour'``."""
    amount, unit = duration.split()
    factor = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60,
              "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}[unit]
    return int(amount) * factor


def last_window_start(ts: Column, slide: str) -> Column:
    """Start of the latest sliding window that holds ``ts``."""
    step = duration_seconds(slide) * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def expand_series(df: DataFrame, first: str, last: str, step: str, out: str,
                  keep: Sequence[str] = (), chunk: int = 4096) -> DataFrame:
    """One row per timestamp ``first, first + step, ... <= last`` for each input row.

    Long ranges are generated in chunks of ``chunk`` steps that are spread
    over tasks before the final expansion, so no single array or task holds
    a whole series.
    """
    step_us = duration_seconds(step) * 1_000_000
    first_us, last_us = F.unix_micros(F.col(first)), F.unix_micros(F.col(last))
    steps = F.floor((last_us - first_us) / F.lit(step_us)).cast("long") + F.lit(1)
    base = df.select(*keep, first_us.alias("_first"), steps.alias("_steps")).filter("_steps > 0")
    chunks = base.select(
        *keep, "_first", "_steps",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             F.floor((F.col("_steps") - 1) / F.lit(chunk)).cast("long"))).alias("_c"))
    chunks = chunks.repartition(*[F.col(k) for k in keep], F.col("_c"))
    lo = F.col("_c") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk), F.col("_steps")) - F.lit(1)
    points = chunks.select(*keep, "_first", F.explode(F.sequence(lo, hi)).alias("_i"))
    return points.select(*keep, F.timestamp_micros(F.col("_first") + F.col("_i") * F.lit(step_us))
                         .alias(out))


def bound_lateness(df: DataFrame, ts: str, delay: str = "30 minutes") -> DataFrame:
    """Event-time watermark on ``ts`` (cast to a timestamp first).

    Stateful operators downstream may drop rows older than the largest
    ``ts`` seen minus ``delay`` and evict state past it.
    """
    if dict(df.dtypes)[ts] != "timestamp":
        df = df.withColumn(ts, F.col(ts).cast("timestamp"))
    return df.withWatermark(ts, delay)


def running_count(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per key since the start (complete or update mode on streams)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
