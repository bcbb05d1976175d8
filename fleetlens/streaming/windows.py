"""Windowed statistics over a stream, emitted once per window.

With an event-time watermark the aggregation keeps each window open until
the watermark passes its end, emits it once in append mode, and then drops
its state. Rows older than the watermark no longer count in closed windows
but still count in windows that remain open; no side output is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import exact_mean, mean_parts
from fleetlens.operators.windows import _extreme_parts, _final_extremes


def watermarked_stats(readings: DataFrame, keys: Sequence[str], size: str = "5 minutes",
                      slide: str = "30 seconds", delay: str = "0 seconds",
                      ts: str = "ts", value: str = "value",
                      identity: Sequence[str] = ()) -> DataFrame:
    """n, avg, min, max per key and sliding window, each window emitted once.

    Rows that are equal in ``identity`` are copies and count once in a window.
    """
    windowed = readings.withWatermark(ts, delay).select(
        *keys, *identity, F.col(value), F.window(F.col(ts), size, slide).alias("_w"))
    if identity:
        windowed = windowed.groupBy(*keys, *identity, "_w").agg(F.first(value).alias(value))
    return (windowed.groupBy(*keys, "_w")
            .agg(*mean_parts(F.col(value)), *_extreme_parts(F.col(value)))
            .select(*keys, F.col("_w.end").alias("window_end"), F.col("_m_n").alias("n"),
                    exact_mean().alias("avg"), *_final_extremes()))
