"""Reshape sampling cycles into per-series broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import integer_text, is_finite, round2, short_decimal
from fleetlens.operators.calibration import FRAME_SERIES
from fleetlens.sources.tables import distinct_records

# Series published as integers; all others as two-decimal values.
INTEGER_METRICS = ["proximity", "co2"]


def measurement_messages(wide: DataFrame, namespace: str = "lab7") -> DataFrame:
    """One message per row and finite measurement column.

    ``wide`` holds ``seq, device_id, ts`` and the eight measurement columns.
    Topic: ``{ns}/sensors/{device}/{SENSOR}/{metric}``. Payload: proximity and
    CO2 truncated to an integer; other values rounded half up to two places and
    written in shortest form with at least one fractional digit.
    """
    pairs = F.array(*[F.struct(F.lit(sensor).alias("sensor"), F.lit(metric).alias("metric"),
                               F.col(col).alias("value"))
                      for col, sensor, metric in FRAME_SERIES])
    long_rows = (wide.select("seq", "device_id", "ts", F.inline(pairs))
                 .filter(is_finite(F.col("value"))))
    payload = (F.when(F.col("metric").isin(INTEGER_METRICS), integer_text(F.col("value")))
               .otherwise(short_decimal(round2(F.col("value")))))
    topic = F.concat_ws("/", F.lit(namespace), F.lit("sensors"), F.col("device_id"),
                        F.col("sensor"), F.col("metric"))
    return long_rows.select("seq", topic.alias("topic"), "device_id", "ts",
                            payload.alias("payload"))


def samples_to_readings(samples: DataFrame, namespace: str = "lab7") -> DataFrame:
    """Messages of distinct ready sampling cycles."""
    cycles = distinct_records(samples.filter(F.col("ready")))
    wide = cycles.select("seq", "device_id", "ts",
                         *[c for c, _, _ in FRAME_SERIES])
    return measurement_messages(wide, namespace)
