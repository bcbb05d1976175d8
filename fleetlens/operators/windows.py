"""Event-time window aggregates: sliding, tumbling and per-hour sketches.

Windows are aligned to 1970-01-01 UTC and half-open, ``start <= ts < end``;
a window with no reading emits nothing.

Sliding statistics are computed in two levels. Readings are first reduced to
one partial (count, sum, min, max) per key and slide-sized bucket, with a
map-side partial aggregate before the shuffle; each bucket partial is then
expanded into the ``size / slide`` windows that contain it and merged. Only
bucket partials are multiplied, never raw readings, and only after they were
brought together by key and hour, so the copies are not shuffled. A key that
holds a third of all rows is still spread over many buckets and hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import exact_mean, mean_parts, merge_mean_parts

_UNITS_US = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000,
             "day": 86_400_000_000}


def _is_negative_zero(v):
    return (v == F.lit(0.0)) & v.cast("string").startswith("-")


def _extreme_parts(v) -> list:
    """Partial min/max that also remember which signed zeros were seen."""
    return [F.min(v).alias("_lo"), F.max(v).alias("_hi"),
            F.bool_or(_is_negative_zero(v)).alias("_nz"),
            F.bool_or((v == F.lit(0.0)) & ~_is_negative_zero(v)).alias("_pz")]


def _merge_extreme_parts() -> list:
    return [F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
            F.bool_or("_nz").alias("_nz"), F.bool_or("_pz").alias("_pz")]


def _final_extremes() -> list:
    """min and max in IEEE total order, so -0.0 sorts below 0.0 whatever the
    arrival order (Spark compares the two as equal). The signed zeros are
    built from the column, because literals -0.0 and 0.0 compare equal and
    the optimizer would merge the branches."""
    lo_zero, hi_zero = F.abs(F.col("_lo")), F.abs(F.col("_hi"))
    lo = F.when(F.col("_lo") == F.lit(0.0),
                F.when(F.col("_nz"), -lo_zero).otherwise(lo_zero)).otherwise(F.col("_lo"))
    hi = F.when(F.col("_hi") == F.lit(0.0),
                F.when(F.col("_pz"), hi_zero).otherwise(-hi_zero)).otherwise(F.col("_hi"))
    return [lo.alias("min"), hi.alias("max")]


def duration_us(text: str | int) -> int:
    """Microseconds of a duration such as ``"5 minutes"`` or ``"30 seconds"``.

    Integers are taken as milliseconds.
    """
    if isinstance(text, int):
        return text * 1000
    amount, unit = text.split()
    unit = unit.lower().rstrip("s")
    return int(float(amount) * _UNITS_US[unit])


def bucket_partials(readings: DataFrame, keys: Sequence[str], slide: str = "30 seconds",
                    ts: str = "ts", value: str = "value") -> DataFrame:
    """Mergeable partial statistics per key and slide-sized bucket.

    Partials of disjoint sets of readings can be merged by ``windows_from_partials``
    (sums of counts and exact sums, min of minima, max of maxima), which lets
    a streaming job keep them as its window state.
    """
    slide_us = duration_us(slide)
    micros = F.unix_micros(F.col(ts))
    bucket = micros - F.pmod(micros, F.lit(slide_us))
    return (readings
            .select(*keys, bucket.alias("_bucket"), F.col(value).alias("_v"))
            .groupBy(*keys, "_bucket")
            .agg(*mean_parts(F.col("_v")), *_extreme_parts(F.col("_v"))))


def windows_from_partials(partials: DataFrame, keys: Sequence[str], size: str = "5 minutes",
                          slide: str = "30 seconds") -> DataFrame:
    """Sliding-window statistics from bucket partials (any number per bucket).

    Each bucket partial is expanded into the ``size / slide`` windows that
    contain it and merged; returns ``*keys, window_end, n, avg, min, max``.

    Partials are shuffled by key and stretch of time before they are expanded. One whose windows
    end in two stretches goes to both. The number of partitions is the session's, because their
    sizes before the expansion say little about the sizes after it.
    """
    size_us, slide_us = duration_us(size), duration_us(slide)
    stretch_us = max(_UNITS_US["hour"], size_us)
    stretch = lambda end: end - F.pmod(end, F.lit(stretch_us))
    ends = [stretch(F.col("_bucket") + F.lit(n * slide_us)) for n in (1, size_us // slide_us)]
    number = int(partials.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = (partials.withColumn("_stretch", F.explode(F.array_distinct(F.array(*ends))))
            .repartition(number, *keys, "_stretch"))
    windows = _into_windows(near, [*keys, "_stretch"], size, slide)
    return _merged(windows.filter(stretch(F.col("_end")) == F.col("_stretch")), [*keys, "_stretch"]).drop("_stretch")


def _into_windows(partials: DataFrame, keys: Sequence[str], size: str, slide: str) -> DataFrame:
    """Each bucket partial once for each window that contains it; ``_end`` is the window's end."""
    size_us, slide_us = duration_us(size), duration_us(slide)
    per_window = size_us // slide_us
    ends = F.sequence(F.col("_bucket") + F.lit(slide_us),
                      F.col("_bucket") + F.lit(per_window * slide_us), F.lit(slide_us))
    return partials.select(*keys, F.explode(ends).alias("_end"), "_m_sx", "_m_nx", "_m_sd",
                           "_m_n", "_lo", "_hi", "_nz", "_pz")


def _merged(expanded: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (expanded.groupBy(*keys, "_end")
            .agg(*merge_mean_parts(), *_merge_extreme_parts())
            .select(*keys, F.timestamp_micros(F.col("_end")).alias("window_end"),
                    F.col("_m_n").cast("long").alias("n"),
                    exact_mean().alias("avg"), *_final_extremes()))


def stats_with_corrections(readings: DataFrame, reached: str, keys: Sequence[str], size: str = "5 minutes",
                           slide: str = "30 seconds") -> DataFrame:
    """Sliding statistics as known when each window closed, and again where readings came later.

    ``reached`` is the latest time that a reading's source had sent before it. The reading is late
    for windows that ended by then. ``kind`` is 'first' for statistics over readings that are not
    late, if there are any, and 'correction' for those over all, if any is late.
    """
    slide_us = duration_us(slide)
    micros = F.unix_micros(reached)
    # Where nothing ended between the reading and what was reached, all readings of a bucket are alike.
    closed = F.when(micros - F.pmod(micros, F.lit(slide_us)) > F.unix_micros("ts"),
                    F.least(micros - F.pmod(micros, F.lit(slide_us)), F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(slide_us)) + duration_us(size)))
    partials = bucket_partials(readings.withColumn("_closed", closed), [*keys, "_closed"], slide)
    windows = _into_windows(partials, [*keys, "_closed"], size, slide)
    is_late = F.coalesce(F.col("_end") <= F.col("_closed"), F.lit(False))
    corrected = windows.filter(is_late).select(*keys, "_end").distinct()
    first = _merged(windows.filter(~is_late), keys).withColumn("kind", F.lit("first"))
    again = _merged(windows.join(corrected, [*keys, "_end"], "left_semi"), keys).withColumn("kind", F.lit("correction"))
    return first.unionByName(again).select(*keys, "window_end", "kind", "n", "avg", "min", "max")


def sliding_stats(readings: DataFrame, keys: Sequence[str], size: str = "5 minutes",
                  slide: str = "30 seconds", ts: str = "ts",
                  value: str = "value") -> DataFrame:
    """n, avg, min and max of ``value`` per key and sliding window.

    Returns ``*keys, window_end, n, avg, min, max``.
    """
    if duration_us(size) % duration_us(slide):
        return _sliding_stats_direct(readings, keys, size, slide, ts, value)
    return windows_from_partials(bucket_partials(readings, keys, slide, ts, value), keys,
                                 size, slide)


def _sliding_stats_direct(readings: DataFrame, keys: Sequence[str], size: str, slide: str,
                          ts: str, value: str) -> DataFrame:
    win = F.window(F.col(ts), size, slide)
    return (readings.groupBy(*keys, win.alias("_w"))
            .agg(*mean_parts(F.col(value)), *_extreme_parts(F.col(value)))
            .select(*keys, F.col("_w.end").alias("window_end"), F.col("_m_n").alias("n"),
                    exact_mean().alias("avg"), *_final_extremes()))


def tumbling_stats(readings: DataFrame, keys: Sequence[str], size: str = "1 hour",
                   ts: str = "ts", value: str = "value") -> DataFrame:
    """n, avg, min and max per key and non-overlapping window.

    Returns ``*keys, window_start, n, avg, min, max``.
    """
    size_us = duration_us(size)
    micros = F.unix_micros(F.col(ts))
    start = micros - F.pmod(micros, F.lit(size_us))
    return (readings.select(*keys, start.alias("_start"), F.col(value).alias("_v"))
            .groupBy(*keys, "_start")
            .agg(*mean_parts(F.col("_v")), *_extreme_parts(F.col("_v")))
            .select(*keys, F.timestamp_micros(F.col("_start")).alias("window_start"),
                    F.col("_m_n").alias("n"), exact_mean().alias("avg"), *_final_extremes()))


def approx_distinct_per_window(readings: DataFrame, keys: Sequence[str], counted: str,
                               size: str = "1 hour", ts: str = "ts",
                               rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``counted`` values per key and window.

    With ``rsd`` 0.02 the relative error has a standard deviation of 2 %, and
    sketches merge map-side, so the shuffle carries one small sketch per key,
    window and task. Returns ``*keys, window_start, <counted-estimate>``.
    """
    size_us = duration_us(size)
    micros = F.unix_micros(F.col(ts))
    start = micros - F.pmod(micros, F.lit(size_us))
    return (readings.select(*keys, start.alias("_start"), counted)
            .groupBy(*keys, "_start")
            .agg(F.approx_count_distinct(counted, rsd).cast("double").alias("estimate"))
            .select(*keys, F.timestamp_micros(F.col("_start")).alias("window_start"),
                    "estimate"))


def series_summary(readings: DataFrame) -> DataFrame:
    """Size of each pooled series ``SENSOR-metric``: readings, devices, time span."""
    return (readings.groupBy("sensor", "metric")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_distinct("device_id").alias("devices"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select(F.concat_ws("-", "sensor", "metric").alias("series_key"),
                    "sensor", "metric", "n", F.col("devices").cast("long").alias("devices"),
                    "first_ts", "last_ts"))
