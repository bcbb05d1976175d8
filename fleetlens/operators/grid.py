"""Readings of a device's series on one common grid of times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import epoch_ms, from_epoch_ms
from fleetlens.operators.calibration import FRAME_SERIES
from fleetlens.schemas import MESSAGE_KEY


def minute_grid(readings: DataFrame, reach_ms: int = 300_000, step_ms: int = 60_000) -> DataFrame:
    """One row per device and grid time with each series' latest value, at most ``reach_ms`` old.

    Grid times are the multiples of ``step_ms``. Times at which no series has a value get no row.

    Of the readings between two grid times only a series' last one is ever the latest at a
    grid time, so the others go before any reading is copied to the times that it reaches.
    """
    column = F.coalesce(*[F.when((F.col("sensor") == sensor) & (F.col("metric") == metric), F.lit(name))
                          for name, sensor, metric in FRAME_SERIES])
    ms = epoch_ms(F.col("ts"))
    first = ms + F.pmod(-ms, F.lit(step_ms))
    last_reached = (F.col("_last._ms") + F.lit(reach_ms)) - F.pmod(F.col("_last._ms") + F.lit(reach_ms), F.lit(step_ms))
    latest = (readings.select("device_id", column.alias("_column"), first.alias("_first"),
                              F.struct(ms.alias("_ms"), *MESSAGE_KEY, "value").alias("_reading"))
              .filter(F.col("_column").isNotNull())
              .groupBy("device_id", "_column", "_first").agg(F.max("_reading").alias("_last")))
    reached = latest.select("device_id", "_column", "_last._ms", "_last.value",
                            F.explode(F.sequence("_first", last_reached, F.lit(step_ms).cast("long"))).alias("_at"))
    values = [F.max_by("value", F.when(F.col("_column") == name, F.col("_ms"))).alias(name)
              for name, _, _ in FRAME_SERIES]
    return (reached.groupBy("device_id", "_at").agg(*values)
            .select("device_id", from_epoch_ms(F.col("_at")).alias("ts"), *[name for name, _, _ in FRAME_SERIES]))
