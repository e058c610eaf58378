"""Per-key state carried across micro-batches.

Rows are grouped by key, so one key's history is always handled by one
state owner, whichever task or executor runs it; the state store is
checkpointed with the query and restored after a restart.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, StructField, StructType

from rivulet.session import RECOMMENDED_CONF, ship_package

# ---------------------------------------------------------------------------
# Change detection with late arrivals
# ---------------------------------------------------------------------------

_READING = ["_ts", "_part", "_off", "_value", "_label"]
_STRETCH = "_ts array<long>, _part array<long>, _off array<long>, _value array<long>, _label array<string>"


def _changes(rows: list[tuple], before: int | None) -> dict[tuple, tuple]:
    """(part, off) -> (ts, label, delta) of every reading that differs from the one before it;
    ``before`` is the value ahead of the first of ``rows``, None if there is none."""
    out = {}
    for ts, part, off, value, label in rows:
        if before is not None and value != before:
            out[part, off] = (ts, label, value - before)
        before = value
    return out


class ChangeMonitor(StatefulProcessor):
    """Finds the changes in each key's readings, with late readings put in order.

    A key's readings are kept by stretch of time, in a map of which only the
    stretches that a micro-batch touches are read.  A small list holds the last
    value of every stretch, which is what the first reading of the next one is
    compared with.  With ``keep``, stretches that lie further behind the newest
    one of their key are forgotten but for their last value, and readings that
    arrive for them later are ignored.
    """

    def __init__(self, columns: Sequence[str], keep: int | None = None):
        self.columns, self.keep = columns, keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.readings = handle.getMapState("readings", "cut long", _STRETCH)
        self.ends = handle.getValueState("ends", "cut array<long>, value array<long>, forgotten long")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        cuts, values, forgotten = self.ends.get() if self.ends.exists() else ([], [], None)
        ends = dict(zip(cuts, values, strict=True))
        fresh = defaultdict(set)
        for row in rows:
            if forgotten is None or row["_cut"] > forgotten:
                fresh[row["_cut"]].add(tuple(row[c] for c in _READING))
        before, change = dict(ends), Row(*self.columns)
        old, new = {}, {}
        for cut, arrived in fresh.items():
            old[cut] = self._read(cut)
            known = {r[:3] for r in old[cut]}  # Others are copies that were read again.
            new[cut] = sorted([*old[cut], *(r for r in arrived if r[:3] not in known)], key=lambda r: r[:3])
            if len(new[cut]) > len(old[cut]):
                self.readings.updateValue((cut,), tuple(map(list, zip(*new[cut], strict=True))))
                ends[cut] = new[cut][-1][3]
        order, older = sorted(ends), sorted(before)
        for cut in list(new):  # A stretch's last value also decides about the first reading after it.
            after = bisect_right(order, cut)
            if after < len(order) and order[after] not in new:
                old[order[after]] = new[order[after]] = self._read(order[after])
        for cut in sorted(new):
            was = _changes(old[cut], _value_before(before, older, cut))
            now = _changes(new[cut], _value_before(ends, order, cut))
            for place, (ts, label, delta) in now.items():
                if was.get(place) != (ts, label, delta):
                    yield change(*key, ts, *place, label, delta, False)
            for place in was.keys() - now.keys():
                ts, label, delta = was[place]
                yield change(*key, ts, *place, label, delta, True)
        self._store(order, ends, forgotten)

    def _read(self, cut: int) -> list[tuple]:
        return list(zip(*self.readings.getValue((cut,)), strict=True)) if self.readings.containsKey((cut,)) else []

    def _store(self, order: list[int], ends: dict[int, int], forgotten: int | None) -> None:
        if self.keep is not None and order and order[0] < order[-1] - self.keep:
            gone = order[:bisect_left(order, order[-1] - self.keep)]
            for cut in gone:
                if self.readings.containsKey((cut,)):
                    self.readings.removeKey((cut,))
            order, forgotten = order[len(gone) - 1:], gone[-1]
        self.ends.update((order, [ends[cut] for cut in order], forgotten))


def _value_before(ends: dict[int, int], order: list[int], cut: int) -> int | None:
    at = bisect_left(order, cut)
    return ends[order[at - 1]] if at else None


def stream_value_changes(stream: DataFrame, keys: Sequence[str], value: str, ts: str,
                         part: str, off: str, label: str, stretch_seconds: int = 21_600,
                         keep_seconds: int | None = None) -> DataFrame:
    """Changes of ``value`` per key in ``(ts, part, off)`` order, as a changelog.

    Every reading that differs from the one before it gives a row with
    ``delta``, keyed by ``(part, off)``.  A late reading re-emits the rows it
    alters, ``deleted`` where they no longer hold; the newest row per place is
    the exact table of changes.  The state keeps all readings, so that none is
    too late, or, with ``keep_seconds``, those of about that time before each
    key's newest one.  Start the query inside :func:`state_on_disk`.
    """
    ship_package(stream.sparkSession)
    prepared = stream.selectExpr(
        *keys, f"unix_micros({ts}) AS _ts", f"CAST({part} AS BIGINT) AS _part",
        f"CAST({off} AS BIGINT) AS _off", f"CAST({value} AS BIGINT) AS _value",
        f"{label} AS _label", f"CAST(floor(unix_micros({ts}) / {stretch_seconds * 1_000_000}) AS BIGINT) AS _cut")
    out = StructType([*(stream.schema[k] for k in keys), *(StructField(c, LongType()) for c in ("_ts", "_part", "_off")),
                      StructField("_label", StringType()), StructField("delta", LongType()),
                      StructField("deleted", BooleanType())])
    keep = None if keep_seconds is None else -(-keep_seconds // stretch_seconds)
    changes = prepared.groupBy(*keys).transformWithState(ChangeMonitor(out.fieldNames(), keep), out, "Append", "None")
    return changes.select(*keys, F.timestamp_micros("_ts").alias(ts), F.col("_part").cast("int").alias(part),
                          F.col("_off").alias(off), F.col("_label").alias(label), "delta", "deleted")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, which maps and lists of state need."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before)


# ---------------------------------------------------------------------------
# Caller-defined state
# ---------------------------------------------------------------------------

# Keys whose partial states a task holds before it sends them on.
PARTIAL_STATES = 100_000


def _partial_states(stream: DataFrame, keys: Sequence[str], value: str, fn: Callable, state_type: DataType) -> DataFrame:
    """``fn`` applied to each task's own rows, batch by batch: one partial state per task and key."""
    schema = StructType([*(stream.schema[k] for k in keys), StructField("_partial", state_type)])
    shape = to_arrow_schema(schema)

    def table(states: dict) -> pa.Table:
        columns = zip(*[(*key, state) for key, state in states.items()], strict=True)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, shape, strict=True)], schema=shape)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}
        for batch in batches:
            values = defaultdict(list)
            for *key, one in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values[tuple(key)].append(one)
            for key, ones in values.items():
                states[key] = fn(ones, states.get(key))
            if len(states) > PARTIAL_STATES:
                yield from table(states).to_batches()
                states = {}
        if states:
            yield from table(states).to_batches()

    return stream.select(*keys, value).mapInArrow(fold, schema)


def update_state_by_key(stream: DataFrame, keys: Sequence[str], value: str,
                        fn: Callable[[list, object], object], state_type: DataType,
                        out: str = "state", merge: Callable[[object, object], object] | None = None) -> DataFrame:
    """Keep ``fn(new_values, previous_state_or_None)`` per key across batches.

    ``fn`` is called once per key and micro-batch with that batch's values
    for the key (keys without new rows keep their state untouched).  The
    output has one row per updated key: the keys and the new state; run it
    in update mode.

    With ``merge``, which joins two states of a key into one, a batch is folded
    in two steps: each task folds its own rows, some thousand at a time, and
    only the partial states meet at the key.  A key that holds half of all rows
    is then never gathered.  Without it all of a batch's values for a key form
    one list, as functions that must see them together need.
    """
    ship_package(stream.sparkSession)
    step = fn
    if merge is not None:
        stream, value = _partial_states(stream, keys, value, fn, state_type), "_partial"

        def step(partials: list, previous):
            return reduce(merge, partials if previous is None else [previous, *partials])

    key_fields = [f for f in stream.schema.fields if f.name in keys]
    out_schema = StructType(key_fields + [StructField(out, state_type)])
    state_schema = StructType([StructField("value", state_type)])

    def apply(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        values = []
        for pdf in batches:
            values.extend(row["value"] for row in pdf["_boxed"])
        previous = state.get[0] if state.exists else None
        new = step(values, previous)
        state.update((new,))
        yield pd.DataFrame([(*key, new)], columns=[*keys, out])

    # Inside a struct, integers stay exact beside NULLs.
    return stream.select(*keys, F.struct(F.col(value).alias("value")).alias("_boxed")).groupBy(*keys).applyInPandasWithState(
        apply, out_schema, state_schema, "update", GroupStateTimeout.NoTimeout)
