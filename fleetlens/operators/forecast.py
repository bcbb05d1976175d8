"""Forecast a series from its recent course.

The model is linear in a reading's own value and its device's means over the last minutes. One
model serves all devices. Values outside the range that was usual in training count as the
nearest usual one, so a broken reading can't throw a forecast far off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import with_surroundings
from fleetlens.schemas import MESSAGE_KEY

# Lengths of the means that forecasts look at.
MEANS_MS = {"mean_5m": 300_000, "mean_30m": 1_800_000}
REACH_MS = max(MEANS_MS.values())
FEATURES = ["level", *MEANS_MS]
# Share of the training values on either side that counts as unusual.
UNUSUAL = 0.001
# Usual values are summed as whole thousandths, so that differences of sums are exact.
SCALE = 1000


@dataclass(frozen=True)
class Model:
    """Weights of ``FEATURES``, and the range of usual values."""

    low: float
    high: float
    intercept: float
    weights: list[float]

    def forecast(self) -> Column:
        """Forecast of a row with features, within the usual range."""
        total = F.lit(self.intercept)
        for name, weight in zip(FEATURES, self.weights):
            total = total + F.col(name) * F.lit(weight)
        return F.least(F.greatest(total, F.lit(self.low)), F.lit(self.high))


def with_later_value(readings: DataFrame, low: float, high: float, horizon_ms: int,
                     within_ms: int = 30_000) -> DataFrame:
    """Adds the features, ``target_ts`` and ``actual`` to readings that have a later one to compare with.

    That is the device's earliest reading at least ``horizon_ms`` and less than ``within_ms`` more
    after it; of several at one time, the last by record key. Features look back only.
    """
    rows = with_surroundings(readings, back_ms=REACH_MS, ahead_ms=horizon_ms + within_ms,
                             chunk_ms=2 * max(REACH_MS, horizon_ms + within_ms))
    series = Window.partitionBy("device_id", "_chunk").orderBy("_ms")
    same_time = Window.partitionBy("device_id", "_chunk", "_ms")
    level = F.least(F.greatest(F.col("value"), F.lit(low)), F.lit(high))
    rows = (rows.withColumn("level", level)
            .withColumn("_units", F.round(F.col("level") * SCALE).cast("decimal(28,0)"))
            .withColumn("_last", F.max(F.struct(*MESSAGE_KEY, "value")).over(same_time)))

    def mean(span_ms: int) -> Column:
        upto = series.rangeBetween(Window.unboundedPreceding, 0)
        older = series.rangeBetween(Window.unboundedPreceding, -(span_ms + 1))
        total = F.sum("_units").over(upto) - F.coalesce(F.sum("_units").over(older), F.lit(0))
        return total.cast("double") / (F.count("_units").over(upto) - F.count("_units").over(older)) / SCALE

    later = F.min(F.struct("ts", "_last.value")).over(series.rangeBetween(horizon_ms, horizon_ms + within_ms - 1))
    return (rows.select("*", *[mean(ms).alias(name) for name, ms in MEANS_MS.items()], later.alias("_later"))
            .filter(F.col("_own") & F.col("_later").isNotNull())
            .select(*readings.columns, *FEATURES, F.col("_later.ts").alias("target_ts"),
                    F.col("_later.value").alias("actual")))


def learn(readings: DataFrame, horizon_ms: int) -> Model:
    """Fit the model to all readings; where none has a later one, the forecast is the value itself."""
    usual = readings.agg(F.percentile_approx("value", [UNUSUAL, 1 - UNUSUAL], 10_000)).first()[0]
    same = Model(-1e15, 1e15, 0.0, [1.0] + [0.0] * len(MEANS_MS))
    if usual is None:
        return same
    low, high = (max(-1e15, min(1e15, v)) for v in usual)
    actual = F.least(F.greatest(F.col("actual"), F.lit(low)), F.lit(high))
    pairs = with_later_value(readings, low, high, horizon_ms).select(*FEATURES, actual.alias("label")).persist()
    try:
        if low == high or pairs.isEmpty():
            return same
        # Means overlap; the small penalty keeps their weights apart where they hardly differ.
        fitted = LinearRegression(solver="normal", regParam=1e-3, elasticNetParam=0.0).fit(
            VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pairs))
        return Model(low, high, float(fitted.intercept), [float(w) for w in fitted.coefficients])
    finally:
        pairs.unpersist()
