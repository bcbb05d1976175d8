"""Readings that jump away from those around them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import with_surroundings


def _middle(ordered: Column) -> Column:
    """Median of a sorted array; halves are added, so that large values don't overflow."""
    n = F.size(ordered)
    at = lambda i: F.get(ordered, F.floor(i / 2).cast("int"))
    return at(n - 1) / 2 + at(n) / 2


def _median_and_spread(values: Column) -> Column:
    """Median of an array and the median distance from it.

    Each step is the element of an array of one, because a lambda's argument is computed once,
    where a repeated expression would be computed again for every value.
    """
    def spread(group: Column) -> Column:
        distances = F.sort_array(F.transform(group["ordered"], lambda v: F.abs(v - group["median"])))
        return F.struct(group["median"].alias("median"),
                        F.transform(F.array(distances), _middle)[0].alias("spread"))

    ordered = F.array(F.sort_array(values))
    medians = F.transform(ordered, lambda o: F.struct(o.alias("ordered"), _middle(o).alias("median")))
    return F.transform(medians, spread)[0]


def mark_glitches(readings: DataFrame, factor: float = 8.0, keys: Sequence[str] = ("device_id", "sensor", "metric"),
                  reach_ms: int = 150_000, least: int = 5) -> DataFrame:
    """Adds ``median``, ``spread`` and ``glitch`` to readings.

    A reading's group is all of its key within ``reach_ms`` before and after it. It is a glitch if
    its group has at least ``least`` readings and it is further than ``factor`` spreads from
    their median. Smaller groups have a median and spread, but no glitches.
    """
    around = (Window.partitionBy(*keys, "_chunk").orderBy("_ms").rangeBetween(-reach_ms, reach_ms))
    grouped = (with_surroundings(readings, back_ms=reach_ms, ahead_ms=reach_ms)
               .withColumn("_group", F.collect_list("value").over(around)).filter("_own")
               .withColumn("_middle", _median_and_spread(F.col("_group"))))
    far = F.abs(F.col("value") - F.col("_middle.median")) > F.lit(float(factor)) * F.col("_middle.spread")
    return grouped.select(*readings.columns, "_middle.*", ((F.size("_group") >= least) & far).alias("glitch"))
