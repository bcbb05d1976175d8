"""How long a measured level stood above a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import threshold_flag, with_surroundings
from fleetlens.schemas import MESSAGE_KEY

DAY_MS = 86_400_000


def _longest(stretches: Column) -> Column:
    """Length of the longest stretch after those that touch were joined; ``stretches`` are in order."""
    def extend(joined: Column, one: Column) -> Column:
        touches = one["start"] <= joined["stop"]
        start = F.when(touches, joined["start"]).otherwise(one["start"])
        stop = F.when(touches, F.greatest(joined["stop"], one["stop"])).otherwise(one["stop"])
        return F.struct(start.alias("start"), stop.alias("stop"), F.greatest(joined["most"], stop - start).alias("most"))

    none = F.struct(*[F.lit(v).cast("long").alias(n) for n, v in (("start", -2**62), ("stop", -2**62), ("most", 0))])
    return F.aggregate(stretches, none, extend, lambda joined: joined["most"])


def daily_exposure(readings: DataFrame, threshold: float = 700.0, stands_ms: int = 300_000) -> DataFrame:
    """Per device and UTC day: time covered by readings, time above ``threshold``, and the mean.

    A reading stands until the device's next one, at most for ``stands_ms``; of several at one
    time the last by record key stands. ``readings`` should hold one series per device.

    A busy device is worked on hour by hour. An hour hands on its sums, its longest stretch above
    the threshold and its first and last ones, as only those can go on in the hours beside it.
    """
    rows = with_surroundings(threshold_flag(readings, threshold), ahead_ms=stands_ms)
    hour = ["device_id", "_chunk"]
    following = F.lead("_ms").over(Window.partitionBy(*hour).orderBy("_ms", *MESSAGE_KEY))
    start, stop, day = F.col("start"), F.col("stop"), F.col("_day")
    spans = (rows.select(*hour, "_own", "value", (F.col("flag") == "yes").alias("above"), F.col("_ms").alias("start"),
                         F.least(following, F.col("_ms") + F.lit(stands_ms)).alias("stop"))
             .filter(F.col("_own") & (stop > start))
             .withColumn("_day", F.explode(F.sequence(F.floor(start / DAY_MS), F.floor((stop - 1) / DAY_MS))))
             .withColumns({"start": F.greatest(start, day * DAY_MS), "stop": F.least(stop, (day + 1) * DAY_MS)}))

    in_order = Window.partitionBy(*hour, "_day").orderBy("start")
    above_until = F.max(F.when(F.col("above"), stop)).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.col("above") & (above_until.isNull() | (above_until < start))
    length, is_above = stop - start, F.col("above")
    stretches = (spans.withColumn("_begins", begins.cast("int"))
                 .withColumn("_stretch", F.sum("_begins").over(in_order))
                 .groupBy(*hour, "_day", "_stretch")
                 .agg(F.sum(length).alias("covered"), F.sum(F.when(is_above, length)).alias("above"),
                      # Lengths in days keep sums of very large values finite.
                      F.sum(F.col("value") * (length / DAY_MS)).alias("weighted"),
                      F.min(F.when(is_above, start)).alias("start"), F.max(F.when(is_above, stop)).alias("stop")))
    stretch = F.when(start.isNotNull(), F.struct("start", "stop"))
    hours = stretches.groupBy(*hour, "_day").agg(
        *[F.sum(c).alias(c) for c in ("covered", "above", "weighted")],
        F.max(stop - start).alias("longest"), F.min(stretch).alias("first"), F.max(stretch).alias("last"))
    edges = F.sort_array(F.flatten(F.collect_list(F.array_compact(F.array("first", "last")))))
    seconds = lambda ms: F.coalesce(ms, F.lit(0)) / F.lit(1000.0)
    return (hours.groupBy("device_id", "_day")
            .agg(*[F.sum(c).alias(c) for c in ("covered", "above", "weighted")],
                 F.max("longest").alias("longest"), edges.alias("edges"))
            .select("device_id", F.date_from_unix_date(day.cast("int")).alias("day"),
                    seconds(F.col("covered")).alias("covered_s"), seconds(F.col("above")).alias("above_s"),
                    seconds(F.greatest("longest", _longest(F.col("edges")))).alias("longest_above_s"),
                    (F.col("weighted") / (F.col("covered") / DAY_MS)).alias("mean_co2")))
