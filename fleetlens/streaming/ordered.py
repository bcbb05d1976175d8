"""Ordered per-key operators over a stream, with typed state in the checkpoint.

Rows reach a stateful operator unsorted and spread over micro-batches. Each key therefore
keeps its rows by day, in parts that are only added to. A timer wakes the key once the
event-time watermark has passed its earliest row; the rows that are due are then handed to
the operator in ``(ts, topic, partition, offset)`` order, day by day, and removed. So the
operators see the same sequence as their batch forms, and a task holds one day of one key at a
time, however much of the log a micro-batch brings. Copies of a record count once. Rows from before
the time up to which their key was handed on are late and dropped, as are rows without a time or value.

Parts are kept by column and name each topic once, because a long log waits in them as a whole.
Rows also travel to their key in packs, since a stateful operator takes much longer over many
small rows than over the same bytes in a few.

What an operator remembers from the rows before (a window, a flag, the last emission) is a
second, small state with columns of its own. The state needs the RocksDB store; ``typed_state``
selects it for the queries started inside it.
"""

from __future__ import annotations

from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Context, Decimal
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from fleetlens.functions.numbers import fixed2
from fleetlens.functions.time import epoch_ms
from fleetlens.session import RECOMMENDED_CONF

#: Rows wait in slices of this length.
SLICE_MS = 86_400_000
#: About as many rows are held before they are stored or handed on.
BLOCK = 50_000
#: So many rows are brought into packs at once, and a pack holds at most so many.
PACKED_AT_ONCE = 500_000
PACK = 500

# Digits that hold any sum of doubles whole, so that values can be taken out of a sum again.
WHOLE = Context(prec=700)
# Values with at most six decimals are summed as whole numbers of millionths where those fit a double.
MILLIONTHS = 1e6


class Reading(NamedTuple):
    ms: int
    topic: str
    partition: int
    offset: int
    device_id: str
    sensor: str
    metric: str
    value: float


_READING = "ms long, topic string, partition int, offset long, device_id string, sensor string, metric string, value double"
_WINDOW = "window array<struct<ms: long, value: double>>"

# Columns of a part with their type codes; ``name`` is the place of a row's topic among the part's names.
_COLUMNS = {"ms": "l", "name": "i", "partition": "i", "offset": "l", "value": "d"}
# Offsets stay a list, so that the state shows which records wait; bytes are read back much faster.
_PART = ("rows struct<ms: binary, name: binary, partition: binary, offset: array<long>, value: binary>, "
         "names array<struct<topic: string, device_id: string, sensor: string, metric: string>>")


# A row in a pack, and the columns of a pack besides its key: the slice, the rows and the names in them.
_RECORD = np.dtype(list(_COLUMNS.items()))
_NAMES = ["topic", "device_id", "sensor", "metric"]
_PACK = "slice long, records binary, " + ", ".join(f"{name}_names array<string>" for name in _NAMES)


def _slices(frame: pd.DataFrame) -> Iterator[tuple[int, dict[str, np.ndarray], list[tuple]]]:
    """Start, columns and names of each slice in the frame. Device and series follow from the topic."""
    name, topics = pd.factorize(frame["topic"])
    first = np.unique(name, return_index=True)[1]
    names = list(zip(topics, *(frame[c].to_numpy()[first] for c in ("device_id", "sensor", "metric"))))
    ms = frame["ms"].to_numpy()
    order = np.argsort(ms, kind="stable")
    columns = {c: (name if c == "name" else frame[c].to_numpy())[order] for c in _COLUMNS}
    starts, at = np.unique(columns["ms"] // SLICE_MS, return_index=True)
    for start, i, j in zip(starts.tolist(), at, [*at[1:], len(ms)]):
        yield start * SLICE_MS, {c: values[i:j] for c, values in columns.items()}, names


def _packs(keys: list[str], start: int, columns: dict[str, np.ndarray], names: list[tuple]) -> pa.RecordBatch:
    """Rows of one slice in packs, each with rows of one key."""
    known = {}
    key_of = np.array([known.setdefault(tuple(name[_NAMES.index(k)] for k in keys), len(known)) for name in names])
    order = np.lexsort((columns["name"], key_of[columns["name"]]))
    records = np.empty(len(order), _RECORD)
    for c, values in columns.items():
        records[c] = values[order]
    name = records["name"].copy()
    key, place = key_of[name], np.arange(len(order))
    is_first = np.diff(key, prepend=-1) != 0
    opens = (place - np.maximum.accumulate(np.where(is_first, place, 0))) % PACK == 0
    is_new = opens | (np.diff(name, prepend=-1) != 0)
    packs, number = np.flatnonzero(opens), np.cumsum(is_new) - 1
    records["name"] = number - number[packs][np.cumsum(opens) - 1]
    ends = np.append(packs, len(order)).astype("int32") * _RECORD.itemsize
    values = list(known)
    listed = pa.array(np.append(number[packs], number[-1] + 1), pa.int32())
    own = [names[i] for i in name[is_new]]
    return pa.record_batch(
        [*(pa.array([values[k][i] for k in key[packs]], pa.string()) for i in range(len(keys))),
         pa.array(np.full(len(packs), start)),
         pa.Array.from_buffers(pa.binary(), len(packs), [None, pa.py_buffer(ends), pa.py_buffer(records)]),
         *(pa.ListArray.from_arrays(listed, pa.array([n[i] for n in own], pa.string())) for i in range(len(_NAMES)))],
        [*keys, "slice", "records", *(f"{n}_names" for n in _NAMES)])


def _packing(keys: list[str]):
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                size += batch.num_rows
            if size and (batch is None or size >= PACKED_AT_ONCE):
                frame = pa.Table.from_batches(held).to_pandas(strings_to_categorical=True)
                held, size = [], 0
                for start, columns, names in _slices(frame):
                    yield _packs(keys, start, columns, names)
    return pack


def _part(columns: dict[str, np.ndarray], names: list[tuple]) -> tuple:
    packed = {c: columns[c].astype(code).tobytes() for c, code in _COLUMNS.items()}
    return tuple(array("l", b) if c == "offset" else b for c, b in packed.items()), names


def _column(values: bytes | list[int] | np.ndarray, code: str) -> np.ndarray:
    return np.frombuffer(values, code) if isinstance(values, (bytes, bytearray)) else np.array(values, code)


def _in_order(parts: list[tuple]) -> tuple[dict[str, np.ndarray], list[tuple]]:
    """Columns and names of all parts' records, each record once, in order."""
    names = sorted({tuple(name) for _, own in parts for name in own})
    place = {name: i for i, name in enumerate(names)}
    columns = {c: np.concatenate([_column(rows[i], code) for rows, _ in parts])
               for i, (c, code) in enumerate(_COLUMNS.items())}
    columns["name"] = np.concatenate([np.array([place[tuple(n)] for n in own])[_column(rows[1], "i")] for rows, own in parts])
    record = [columns[c] for c in ("ms", "name", "partition", "offset")]
    order = np.lexsort(record[::-1])
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[order][1:] != c[order][:-1] for c in record], axis=0)
    return {c: values[order[new]] for c, values in columns.items()}, names


def _readings(columns: dict[str, np.ndarray], names: list[tuple]) -> list[Reading]:
    return [Reading(ms, names[name][0], partition, offset, *names[name][1:], value)
            for ms, name, partition, offset, value in zip(*(columns[c].tolist() for c in _COLUMNS))]


class OrderedOperator(StatefulProcessor):
    """Hands each key's readings to ``release`` in order, once the watermark has passed them."""

    #: Columns of the result, and of what is kept between two calls of ``release``.
    output: str
    memory: str

    def release(self, rows: list[Reading], memory: tuple | None) -> tuple[list[tuple], tuple]:
        """Result rows (times in milliseconds) and the new memory; at first it is null."""
        raise NotImplementedError

    def matters(self, columns: dict[str, np.ndarray], names: list[tuple]) -> np.ndarray | slice:
        """Which rows can make a difference to ``release``; the others are left out."""
        return slice(None)

    def init(self, handle) -> None:
        self._handle = handle
        self._waiting = handle.getMapState("waiting", "slice long, part long", _PART)
        self._memory = handle.getValueState("memory", self.memory)
        # The number of the next part, the timer that is set, and the time up to which rows were handed on.
        self._next = handle.getValueState("next", "part long, wake long, passed long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        part, timer, passed = self._next.get() or (0, None, None)
        wake, held, size = timer, {}, 0
        for pack in chain((p for frame in rows for p in frame.itertuples(index=False)), [None]):
            if pack is not None:
                records = np.frombuffer(pack.records, _RECORD)
                if passed is not None:
                    records = records[records["ms"] >= passed]
                if len(records):
                    names = list(zip(*(getattr(pack, f"{name}_names") for name in _NAMES)))
                    held.setdefault(pack.slice, []).append(([records[c] for c in _COLUMNS], names))
                    size += len(records)
                    earliest = int(records["ms"].min()) + 1
                    wake = earliest if wake is None else min(wake, earliest)
            if size and (pack is None or size >= BLOCK):
                for start, parts in held.items():
                    self._waiting.updateValue((start, part), _part(*_in_order(parts)))
                part, held, size = part + 1, {}, 0
        if wake != timer:
            if timer is not None:
                self._handle.deleteTimer(timer)
            self._handle.registerTimer(wake)
        self._next.update((part, wake, passed))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        passed = timerValues.getCurrentWatermarkInMs()
        before = memory = self._memory.get()
        found, wake = [], None
        for start, places in groupby(sorted(map(tuple, self._waiting.keys())), lambda place: place[0]):
            if start >= passed:
                wake = start + 1
                break
            places = list(places)
            columns, names = _in_order([self._waiting.getValue(place) for place in places])
            for place in places:
                self._waiting.removeKey(place)
            due = int(np.searchsorted(columns["ms"], passed))
            if due:
                ready = {c: v[:due] for c, v in columns.items()}
                kept = self.matters(ready, names)
                own, memory = self.release(_readings({c: v[kept] for c, v in ready.items()}, names), memory)
                found += own
            if due < len(columns["ms"]):
                self._waiting.updateValue(places[0], _part({c: v[due:] for c, v in columns.items()}, names))
                wake = int(columns["ms"][due]) + 1
                break
            if len(found) >= BLOCK:
                yield self._frame(found)
                found = []
        if wake is not None:
            self._handle.registerTimer(wake)
        self._next.update((self._next.get()[0], wake, passed))
        if memory is not before:
            self._memory.update(memory)
        if found:
            yield self._frame(found)

    def _frame(self, found: list[tuple]) -> pd.DataFrame:
        columns = dict(column.split() for column in self.output.split(", "))
        frame = pd.DataFrame(found, columns=list(columns))
        return frame.assign(**{name: pd.to_datetime(frame[name], unit="ms", utc=True)
                               for name, kind in columns.items() if kind == "timestamp"})


def _means(rows: list[Reading], window: deque, span_ms: int) -> Iterator[tuple[Reading, int, float]]:
    """Each row with number and mean of the readings in the span up to it; ``window`` moves along."""
    values = np.array([v for _, v in window] + [r.value for r in rows])
    whole = np.rint(values * MILLIONTHS) if np.abs(values).max() < 1e9 else np.full(1, np.inf)
    if np.abs(whole).sum() < 2**53 and (whole / MILLIONTHS == values).all():
        ms = np.array([t for t, _ in window] + [r.ms for r in rows])
        sums, now = np.append(0, np.cumsum(whole)), ms[len(window):]
        first, end = np.searchsorted(ms, now - span_ms), np.searchsorted(ms, now, side="right")
        n = end - first
        window.extend((r.ms, r.value) for r in rows)
        for _ in range(first[-1]):
            window.popleft()
        yield from zip(rows, n.tolist(), ((sums[end] - sums[first]) / (n * MILLIONTHS)).tolist())
        return
    exact = lambda value: Decimal(repr(value))
    total = Decimal(0)
    for _, value in window:
        total = WHOLE.add(total, exact(value))
    i = 0
    while i < len(rows):
        now, first = rows[i].ms, i
        while i < len(rows) and rows[i].ms == now:
            window.append((now, rows[i].value))
            total = WHOLE.add(total, exact(rows[i].value))
            i += 1
        while window[0][0] < now - span_ms:
            total = WHOLE.subtract(total, exact(window.popleft()[1]))
        mean = float(total / len(window))
        yield from ((row, len(window), mean) for row in rows[first:i])


class TrailingMean(OrderedOperator):
    """The mean over the trailing span, for each reading."""

    output = ("topic string, partition int, offset long, device_id string, sensor string, metric string, "
              "ts timestamp, value double, n long, mean double")
    memory = _WINDOW

    def __init__(self, span_ms: int):
        self.span_ms = span_ms

    def release(self, rows, memory):
        window = deque(map(tuple, memory[0] if memory else ()))
        found = [(*r[1:7], r.ms, r.value, n, mean) for r, n, mean in _means(rows, window, self.span_ms)]
        return found, (list(window),)


class ThrottledMean(OrderedOperator):
    """That mean, more than a gap after the last one; the first reading only starts the clock."""

    output = "device_id string, ts timestamp, topic string, partition int, offset long, mean double"
    memory = f"{_WINDOW}, emitted long"

    def __init__(self, span_ms: int, gap_ms: int):
        self.span_ms, self.gap_ms = span_ms, gap_ms

    def release(self, rows, memory):
        window = deque(map(tuple, memory[0] if memory else ()))
        emitted = memory[1] if memory else rows[0].ms
        found = []
        for r, _, mean in _means(rows, window, self.span_ms):
            if r.ms > emitted + self.gap_ms:
                emitted = r.ms
                found.append((r.device_id, r.ms, r.topic, r.partition, r.offset, mean))
        return found, (list(window), emitted)


def _starts_run(flags: np.ndarray) -> np.ndarray:
    """True where a flag differs from the one before, and for the first."""
    return np.append(True, flags[1:] != flags[:-1])


class FlagChanges(OrderedOperator):
    """Readings at which the flag "above the threshold" changes, and the first one."""

    output = ("topic string, partition int, offset long, device_id string, ts timestamp, value double, "
              "flag string")
    memory = "flag string"

    def __init__(self, threshold: float):
        self.threshold = threshold

    def matters(self, columns, names):
        return _starts_run(columns["value"] > self.threshold)

    def release(self, rows, memory):
        last, found = memory[0] if memory else None, []
        for r in rows:
            flag = "yes" if r.value > self.threshold else "no"
            if flag != last:
                found.append((r.topic, r.partition, r.offset, r.device_id, r.ms, r.value, flag))
            last = flag
        return found, (last,)


class AdjacentHits(OrderedOperator):
    """Two proximity readings above a value that follow each other within the horizon."""

    output = ("device_id string, first_topic string, first_partition int, first_offset long, "
              "first_ts timestamp, second_ts timestamp, first_value double, second_value double")
    memory = _READING

    def __init__(self, min_value: float, horizon_ms: int):
        self.min_value, self.horizon_ms = min_value, horizon_ms

    def matters(self, columns, names):
        # Of readings in a row that are no hits, one is enough to keep the hits around them apart.
        is_proximity = np.array([metric == "proximity" for *_, metric in names])
        hit = is_proximity[columns["name"]] & (columns["value"] > self.min_value)
        return hit | _starts_run(hit)

    def release(self, rows, memory):
        hit = lambda r: r.metric == "proximity" and r.value > self.min_value
        rows = [*([Reading(*memory)] if memory else ()), *rows]
        found = [(a.device_id, a.topic, a.partition, a.offset, a.ms, b.ms, a.value, b.value)
                 for a, b in zip(rows, rows[1:]) if hit(a) and hit(b) and b.ms - a.ms < self.horizon_ms]
        return found, tuple(rows[-1])


@contextmanager
def typed_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in the RocksDB store, whatever the session's default."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, RECOMMENDED_CONF[name])
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def ordered_stream(readings: DataFrame, operator: OrderedOperator, keys: list[str],
                   delay: str = "1 minute") -> DataFrame:
    """Apply an ordered operator to a streaming DataFrame of readings.

    ``readings`` has the columns of ``ingest_payloads``; ``delay`` is how
    long rows may arrive out of order before they count as late.
    """
    rows = (readings.filter(F.col("ts").isNotNull() & F.col("value").isNotNull())
            .withWatermark("ts", delay)
            .select(epoch_ms(F.col("ts")).alias("ms"), *Reading._fields[1:]))
    # By slice too, so that a busy key is packed by several tasks.
    packs = (rows.repartition(*keys, F.floor(F.col("ms") / SLICE_MS))
             .mapInArrow(_packing(keys), ", ".join([*(f"{k} string" for k in keys), _PACK])))
    return (packs.groupBy(*keys)
            .transformWithStateInPandas(operator, operator.output, "append", "eventTime"))


def trailing_mean_stream(readings: DataFrame, span_ms: int = 300_000,
                         delay: str = "1 minute") -> DataFrame:
    return ordered_stream(readings, TrailingMean(span_ms), ["device_id", "sensor", "metric"], delay)


def throttled_mean_stream(light: DataFrame, span_ms: int = 300_000, gap_ms: int = 30_000,
                          delay: str = "1 minute") -> DataFrame:
    out = ordered_stream(light, ThrottledMean(span_ms, gap_ms), ["device_id"], delay)
    return out.withColumn("payload", fixed2(F.col("mean")))


def flag_changes_stream(co2: DataFrame, threshold: float = 700.0,
                        delay: str = "1 minute") -> DataFrame:
    return ordered_stream(co2, FlagChanges(threshold), ["device_id"], delay)


def adjacent_hits_stream(readings: DataFrame, min_value: float = 5.0, horizon_ms: int = 10_000,
                         delay: str = "1 minute") -> DataFrame:
    return ordered_stream(readings, AdjacentHits(min_value, horizon_ms), ["device_id"], delay)
