"""Sliding and tumbling window statistics."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.operators import windows
from fleetlens.plans import queries
from tests.helpers import at


def _readings(spark, rows):
    return spark.createDataFrame([("S", "m", at(s), v) for s, v in rows],
                                 "sensor string, metric string, ts timestamp, value double")


def test_short_windows_by_hand(spark):
    # 30 s windows every 10 s; an all-negative window keeps a negative max.
    df = _readings(spark, [(0, -4.0), (10, -2.0), (30, 6.0)])
    got = {(r.window_end - at(0).replace(tzinfo=None)).seconds: (r.n, r.avg, r.min, r.max)
           for r in windows.sliding_stats(df, ["sensor", "metric"], "30 seconds",
                                          "10 seconds").collect()}
    assert got == {10: (1, -4.0, -4.0, -4.0), 20: (2, -3.0, -4.0, -2.0),
                   30: (2, -3.0, -4.0, -2.0), 40: (2, 2.0, -2.0, 6.0), 50: (1, 6.0, 6.0, 6.0),
                   60: (1, 6.0, 6.0, 6.0)}


def test_signed_zero_extremes_do_not_depend_on_order(spark):
    df = _readings(spark, [(0, 0.0), (1, -0.0), (2, -0.0), (3, 0.0)])
    row = windows.sliding_stats(df, ["sensor", "metric"], "30 seconds", "10 seconds").first()
    assert str(row.min) == "-0.0" and str(row.max) == "0.0"


def test_window_laws_on_the_broker_log(spark, sf001):
    readings = queries._readings(spark, sf001)
    total = readings.count()
    stats = queries.sliding_stats_5m(spark, sf001)
    row = stats.agg(F.sum("n").alias("n"),
                    F.sum(F.when((F.col("min") <= F.col("avg") + 1e-9)
                                 & (F.col("avg") <= F.col("max") + 1e-9), 0).otherwise(1))
                    .alias("bad")).first()
    assert row.n == 10 * total and row.bad == 0
    hourly = queries.tumbling_stats_hourly(spark, sf001).agg(F.sum("n")).first()[0]
    assert hourly == total
    by_device = queries.sliding_stats_5m_by_device(spark, sf001).groupBy(
        "sensor", "metric", "window_end").agg(F.sum("n").alias("n_devices"))
    joined = by_device.join(stats.select("sensor", "metric", "window_end", "n"),
                            ["sensor", "metric", "window_end"], "full")
    assert joined.filter(~F.col("n").eqNullSafe(F.col("n_devices"))).count() == 0


def test_approximate_devices_within_ten_percent(spark, sf001):
    readings = queries._readings(spark, sf001)
    exact = (readings.groupBy("sensor", "metric", F.window("ts", "1 hour").start.alias("window_start"))
             .agg(F.countDistinct("device_id").alias("exact")))
    approx = queries.active_devices_approx(spark, sf001)
    joined = exact.join(approx, ["sensor", "metric", "window_start"], "full")
    assert joined.filter(F.col("exact").isNull() | F.col("devices").isNull()).count() == 0
    assert joined.filter(F.abs(F.col("devices") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0


def test_partials_are_copied_into_windows_after_the_last_shuffle(spark):
    stats = windows.sliding_stats(_readings(spark, [(3490, 1.0), (3610, 3.0)]), ["sensor", "metric"])
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.index("explode(sequence") < plan.index("Exchange")
    # The windows on both sides of the full hour are whole.
    assert sorted(r.n for r in stats.collect()) == [1] * 8 + [2] * 6
    assert sum(r.avg * r.n for r in stats.collect()) == 40.0
