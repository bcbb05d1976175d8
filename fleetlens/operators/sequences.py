"""Ordered per-device analytics: trailing means, flag changes, adjacent pairs.

Every operator here follows a per-key sequence ordered by event time and then
by a stable record identity. A naive window partitioned by device puts a whole
device into one task, and a busy device can hold a third of all rows. These
operators therefore cut each key's sequence into fixed time chunks
(``chunk_ms``: an hour for trailing windows, ten minutes for the others) and partition by ``(key, chunk)``:

* trailing windows copy the last ``span`` of each chunk into the next chunk as
  context rows, so each chunk sees every row its frames can reach;
* adjacent-pair matching copies the first ``horizon`` of each chunk back into
  the previous chunk;
* change detection takes the last value of the previous non-empty chunk from
  a small per-chunk table.

All three are exact, and a hot device is spread over as many tasks as it has
chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import exact_mean, exact_value, fixed2
from fleetlens.functions.time import epoch_ms
from fleetlens.operators.throttle import throttle

HOUR_MS = 3_600_000


# Chunks of operators that look back or ahead by seconds only.
SHORT_MS = 600_000


def _with_chunk(df: DataFrame, ts: str, chunk_ms: int) -> DataFrame:
    """Adds ``_ms`` and ``_chunk``, the start of the row's chunk."""
    ms = epoch_ms(F.col(ts))
    return df.withColumn("_ms", ms).withColumn("_chunk", ms - F.pmod(ms, F.lit(chunk_ms)))


def _copy_into_neighbour(df: DataFrame, is_copied: Column, shift_ms: int) -> DataFrame:
    """Each row once as its own (``_own``) and, where ``is_copied``, once more as
    a context row of the chunk ``shift_ms`` later. One pass, no second scan."""
    shifts = F.when(is_copied, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (df.withColumn("_copy", F.explode(shifts))
            .withColumn("_own", F.col("_copy") == 0)
            .withColumn("_chunk", F.col("_chunk") + F.col("_copy") * F.lit(shift_ms))
            .drop("_copy"))


def with_surroundings(df: DataFrame, ts: str = "ts", back_ms: int = 0, ahead_ms: int = 0,
                      chunk_ms: int = HOUR_MS) -> DataFrame:
    """Rows with their time ``_ms`` and ``_chunk``; each chunk also gets the rows around it.

    Those reach ``back_ms`` before and ``ahead_ms`` after the chunk, and ``_own`` is false for them,
    so that frames of that reach are whole within ``(key, _chunk)``.
    """
    if chunk_ms < max(back_ms, ahead_ms):
        raise ValueError("chunk_ms must be at least as long as the reach")
    base = _with_chunk(df, ts, chunk_ms)
    into_next = F.when(F.col("_ms") >= F.col("_chunk") + F.lit(chunk_ms - back_ms), F.lit(1))
    into_previous = F.when(F.col("_ms") < F.col("_chunk") + F.lit(ahead_ms), F.lit(-1))
    return (base.withColumn("_shift", F.explode(F.array_compact(F.array(F.lit(0), into_next, into_previous))))
            .withColumn("_own", F.col("_shift") == 0)
            .withColumn("_chunk", F.col("_chunk") + F.col("_shift") * F.lit(chunk_ms))
            .drop("_shift"))


def _trailing(readings: DataFrame, keys: Sequence[str], span_ms: int, ts: str, value: str,
              chunk_ms: int) -> DataFrame:
    """Rows with ``n`` and ``mean`` over ``[ts - span, ts]``, keeping ``_ms``/``_chunk``.

    A sliding frame would re-aggregate the whole frame for every row, which
    grows with the density of a series. Instead two running frames are
    evaluated incrementally, everything up to the row (peers included) and
    everything older than the span, and subtracted. Counts and decimal sums
    are exact, so the difference is exact too. Values beyond the decimal range
    are not subtracted, since a huge one would take smaller ones with it: they are
    rare and kept in a list, from which each row adds up those within its span.
    """
    if chunk_ms < span_ms:
        raise ValueError("chunk_ms must be at least span_ms")
    base = _with_chunk(readings, ts, chunk_ms)
    tail = F.col("_ms") >= F.col("_chunk") + F.lit(chunk_ms - span_ms)
    both = _copy_into_neighbour(base, tail, chunk_ms)
    ordered = Window.partitionBy(*keys, "_chunk").orderBy("_ms")
    upto = ordered.rangeBetween(Window.unboundedPreceding, 0)
    older = ordered.rangeBetween(Window.unboundedPreceding, -(span_ms + 1))
    v = F.col(value)
    exact = exact_value(v)
    parts = {"sx": F.sum(exact), "nx": F.count(exact), "n": F.count(v)}
    spans = [(agg.over(upto) - F.coalesce(agg.over(older), F.lit(0))).alias(f"_m_{name}")
             for name, agg in parts.items()]
    beyond = F.when(exact.isNull() & v.isNotNull(), F.struct("_ms", v.alias("v")))
    inside = F.filter("_beyond", lambda x: x["_ms"] >= F.col("_ms") - F.lit(span_ms))
    total = F.aggregate(inside, F.coalesce(F.col("_m_sx").cast("double"), F.lit(0.0)), lambda s, x: s + x["v"])
    return (both.select("*", *spans, F.collect_list(beyond).over(upto).alias("_beyond"))
            .withColumn("_m_sd", total)
            .withColumn("n", F.col("_m_n"))
            .withColumn("mean", exact_mean())
            .filter(F.col("_own"))
            .drop("_own", "_m_sx", "_m_nx", "_m_sd", "_m_n", "_beyond"))


def trailing_mean(readings: DataFrame, keys: Sequence[str] = ("device_id", "sensor", "metric"),
                  span_ms: int = 300_000, ts: str = "ts", value: str = "value",
                  chunk_ms: int = HOUR_MS) -> DataFrame:
    """Adds ``n`` and ``mean``: readings of the key in ``[ts - span, ts]``.

    Both ends are inclusive, and every reading with the same time counts,
    whatever its arrival order.
    """
    return _trailing(readings, keys, span_ms, ts, value, chunk_ms).drop("_ms", "_chunk")


def throttled_mean(readings: DataFrame, keys: Sequence[str] = ("device_id",),
                   tie_order: Sequence[str] = ("topic", "partition", "offset"),
                   gap_ms: int = 30_000, span_ms: int = 300_000, ts: str = "ts",
                   value: str = "value", chunk_ms: int = HOUR_MS,
                   context: str | None = None) -> DataFrame:
    """Trailing mean emitted at most once per ``gap_ms`` per key.

    ``readings`` should hold one series per key. Per key, in order of time
    and then ``tie_order``, the first reading sets the anchor time and is
    not emitted; each later reading more than ``gap_ms`` after the anchor is
    emitted with its trailing mean and becomes the anchor. Nothing is
    emitted during silence. Adds ``n``, ``mean`` and ``payload`` (the mean with
    exactly two decimals).

    To go on from an earlier emission, give the readings from that one on, and those of the span
    before it marked in the boolean column ``context``: they only count in means.
    """
    if gap_ms > span_ms:
        raise ValueError("gap_ms must not exceed span_ms (chunks are at least span_ms long)")
    rows = _trailing(readings, keys, span_ms, ts, value, chunk_ms)
    if context is not None:
        rows = rows.filter(~F.col(context)).drop(context)
    emitted = throttle(rows, keys, ["_ms", *tie_order], gap_ms)
    return emitted.withColumn("payload", fixed2(F.col("mean"))).drop("_ms", "_chunk")


def threshold_flag(readings: DataFrame, threshold: float = 700.0, value: str = "value") -> DataFrame:
    """Adds ``flag``: 'yes' when the value exceeds ``threshold``, else 'no'."""
    over = (F.col(value) > F.lit(threshold)) & ~F.isnan(F.col(value))
    return readings.withColumn("flag", F.when(over, F.lit("yes")).otherwise(F.lit("no")))


def value_changes(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  ts: str = "ts", chunk_ms: int = SHORT_MS) -> DataFrame:
    """Rows that are their key's first or whose ``value`` differs from the
    value of the row just before them in ``order`` (which starts with ``ts``).

    ``value`` must not be null; rows without a key or time are left out. One window pass over ``(key, chunk)`` gives
    each row its predecessor within the chunk and marks the chunk's last row;
    the last values, one row per non-empty chunk, are shifted to the next
    non-empty chunk of the key and joined back for the chunk's first row.
    """
    # Keys are required; stating it here keeps the upstream of both branches
    # identical (the join would otherwise add null checks to one side only),
    # so they share the upstream shuffle.
    present = F.col("_chunk").isNotNull()
    for k in keys:
        present = present & F.col(k).isNotNull()
    base = _with_chunk(df, ts, chunk_ms).filter(present)
    in_chunk = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    marked = (base.withColumn("_prev", F.lag(F.col(value)).over(in_chunk))
              .withColumn("_is_last", F.lead(F.lit(1)).over(in_chunk).isNull()))
    across = Window.partitionBy(*keys).orderBy("_chunk")
    carry = (marked.filter(F.col("_is_last"))
             .select(*keys, "_chunk", F.lag(F.col(value)).over(across).alias("_carry")))
    joined = marked.join(carry, [*keys, "_chunk"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    changed = prev.isNull() | (prev != F.col(value))
    return joined.filter(changed).drop("_prev", "_is_last", "_carry", "_ms", "_chunk")


def adjacent_pairs(df: DataFrame, keys: Sequence[str], order: Sequence[str], hit: Column,
                   horizon_ms: int, carry: Sequence[str], ts: str = "ts",
                   chunk_ms: int = SHORT_MS) -> DataFrame:
    """Pairs of a row and the row directly after it within its key, both ``hit``
    and less than ``horizon_ms`` apart.

    Any row of the key in between breaks a pair; rows of other keys do not.
    Pairs overlap. Returns the first row's columns plus ``next_<c>`` for each
    column ``c`` in ``carry``.
    """
    if chunk_ms < horizon_ms:
        raise ValueError("chunk_ms must be at least horizon_ms")
    base = _with_chunk(df.withColumn("_hit", hit), ts, chunk_ms)
    head = F.col("_ms") < F.col("_chunk") + F.lit(horizon_ms)
    both = _copy_into_neighbour(base, head, -chunk_ms)
    w = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    nxt = F.lead(F.struct(F.col("_ms"), F.col("_hit"), *[F.col(c) for c in carry])).over(w)
    paired = both.withColumn("_next", nxt).filter(F.col("_own") & F.col("_hit"))
    match = (F.col("_next._hit")
             & (F.col("_next._ms") - F.col("_ms") < F.lit(horizon_ms)))
    out = paired.filter(match)
    for c in carry:
        out = out.withColumn(f"next_{c}", F.col(f"_next.{c}"))
    return out.drop("_next", "_hit", "_own", "_ms", "_chunk")


def silences(readings: DataFrame, keys: Sequence[str], threshold_s: float, ts: str = "ts") -> DataFrame:
    """Stretches longer than ``threshold_s`` in which a key has no row.

    Returns ``*keys, last_ts, next_ts, seconds``. A key's last silence runs to the latest
    time of all keys and has a null ``next_ts``. Within a chunk each time's successor is
    the next row; for a chunk's last time it is the first of the key's next chunk, taken
    from a table of one row per key and chunk.
    """
    times = _with_chunk(readings.select(*keys, F.col(ts).alias("last_ts")).distinct(), "last_ts", HOUR_MS)
    inside = F.lead("last_ts").over(Window.partitionBy(*keys, "_chunk").orderBy("last_ts"))
    after = F.lead("_first").over(Window.partitionBy(*keys).orderBy("_chunk"))
    chunks = (times.groupBy(*keys, "_chunk").agg(F.min("last_ts").alias("_first"))
              .select(*keys, "_chunk", after.alias("_after")))
    end = F.lit(times.agg(F.max("last_ts")).first()[0]).cast("timestamp")
    seconds = (F.unix_micros(F.coalesce("next_ts", end)) - F.unix_micros("last_ts")) / F.lit(1e6)
    return (times.withColumn("_next", inside).join(chunks, [*keys, "_chunk"])
            .withColumn("next_ts", F.coalesce("_next", "_after"))
            .select(*keys, "last_ts", "next_ts", seconds.alias("seconds"))
            .filter(F.col("seconds") > F.lit(threshold_s)))


def running_max(df: DataFrame, keys: Sequence[str], at: Column, value: Column, step: int,
                name: str) -> DataFrame:
    """Adds ``name``: the largest ``value`` of the key's rows whose ``at`` is not greater than the row's.

    With a structure that starts with a time as ``value``, null where a row has none, this is the
    latest one so far. ``at`` is a whole number. Rows are partitioned by key and stretches of
    ``step``; what earlier stretches reached comes from a table of one row per key and stretch.
    """
    base = (df.withColumn("_at", at).withColumn("_chunk", F.col("_at") - F.pmod("_at", F.lit(step)))
            .withColumn("_value", value))
    inside = Window.partitionBy(*keys, "_chunk").orderBy("_at")
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = (base.groupBy(*keys, "_chunk").agg(F.max("_value").alias("_most"))
               .select(*keys, "_chunk", F.max("_most").over(before).alias("_carried")))
    return (base.withColumn("_inside", F.max("_value").over(inside))
            .join(carried, [*keys, "_chunk"], "left")
            .withColumn(name, F.greatest("_inside", "_carried"))
            .drop("_at", "_chunk", "_value", "_inside", "_carried"))
