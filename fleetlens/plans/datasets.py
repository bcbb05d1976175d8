"""Jobs that keep tables derived from the stored telemetry: features, reports, clean history.

The daily jobs hold tables partitioned by UTC date. A run lands what was added to the broker
log since the run before, and writes anew only the dates that the new readings change. So a
late reading corrects the rows stored for its time, and the table always equals one run over
all input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import erasure, exposure, forecast, glitches, grid
from fleetlens.operators.calibration import FRAME_SERIES
from fleetlens.plans import queries
from fleetlens.plans.jobs import _land_messages
from fleetlens.plans.landing import (latest_version, read_dates, read_if_exists, read_versions, recorded,
                                     write_dates, write_version)
from fleetlens.schemas import MESSAGE_KEY, MESSAGES
from fleetlens.session import new_run_dir
from fleetlens.sources.replay import stream_table
from fleetlens.sources.sinks import with_event_date
from fleetlens.sources.tables import read_table, table_path

DAY = dt.timedelta(days=1)


def _changed_dates(readings: DataFrame, reach_s: int) -> DataFrame:
    """Dates with a time at most ``reach_s`` from one of the readings."""
    reach = F.make_dt_interval(secs=F.lit(reach_s))
    times = readings.select(F.explode(F.array(F.col("ts") - reach, F.col("ts") + reach)).alias("ts"))
    return with_event_date(times).select("event_date").distinct()


def _keep_daily(spark: SparkSession, root: str, out: str, schema: str, reach_s: int,
                results: Callable[[DataFrame], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """Bring the daily table of ``results(readings)`` up to date and return it.

    ``results`` gives rows with ``event_date``, each of which depends on readings at most
    ``reach_s`` away from that date.
    """
    _land_messages(spark, stream_table(spark, root, "messages", MESSAGES), out,
                   lambda fresh: _changed_dates(fresh, reach_s))
    table = f"{out}/daily"
    news, done = recorded(spark, f"{out}/news"), recorded(spark, f"{table}/_dates")
    changed = None
    if news and max(news) > max(done, default=-1):
        changed = (read_versions(spark, f"{out}/news", "event_date date", max(done, default=None))
                   .select("event_date").distinct())
        # One value for each day of the calendar, so that the scan opens only these days' folders.
        days = {r.event_date for r in changed.collect()}
        readings = read_if_exists(spark, f"{out}/readings")
        if days and readings is not None:
            beside = {d + s for d in days for s in (-DAY, DAY)} - days
            second = F.pmod(F.unix_seconds("ts"), F.lit(86_400))
            near_midnight = (second <= reach_s) | (second >= 86_400 - reach_s - 1)
            date = F.col("event_date")
            rows = results(readings.filter(date.isin(days) | (date.isin(beside) & near_midnight)).drop("event_date"))
            write_dates(rows.filter(date.isin(days)).hint("rebalance", date), changed, table, max(news), partition_by)
    stored = read_dates(spark, table, f"{schema}, event_date date")
    return spark.createDataFrame([], f"{schema}, event_date date") if stored is None else stored


def readings_grid_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each device's eight series on one minute grid, as wide rows for analysis and training."""
    out = out or new_run_dir(spark, "readings_grid_job")
    names = [name for name, _, _ in FRAME_SERIES]
    schema = ", ".join(["device_id string", "ts timestamp", *[f"{name} double" for name in names]])
    rows = _keep_daily(spark, root, out, schema, 300, lambda readings: with_event_date(grid.minute_grid(readings)))
    return rows.drop("event_date")


def co2_exposure_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per device and day, how long CO2 stood above the threshold, and its mean over time."""
    out = out or new_run_dir(spark, "co2_exposure_job")

    def report(readings: DataFrame) -> DataFrame:
        days = exposure.daily_exposure(queries._series(readings, "SCD41", "co2"), queries.CO2_THRESHOLD)
        return days.withColumn("event_date", F.col("day"))

    schema = ("device_id string, day date, covered_s double, above_s double, longest_above_s double, "
              "mean_co2 double")
    return _keep_daily(spark, root, out, schema, 300, report).drop("event_date")


def glitch_cleaning_job(spark: SparkSession, root: str, out: str | None = None, factor: float = 8.0) -> DataFrame:
    """Readings that jump away from those around them, kept apart from the clean history.

    Both tables are folders of one write, ``kind=glitch`` and ``kind=clean``, so each reading is
    always in exactly one of them. ``clean_history`` reads the other one. Proximity jumps by
    nature and is always clean. The factor holds for a whole ``out`` folder.
    """
    out = out or new_run_dir(spark, "glitch_cleaning_job")
    rows = _keep_daily(spark, root, out, _MARKED, 150, lambda readings: _sorted_out(readings, factor), ["kind"])
    return rows.filter(F.col("kind") == "glitch").drop("kind", "event_date", "namespace")


_MARKED = ("topic string, partition int, offset long, namespace string, device_id string, sensor string, "
           "metric string, ts timestamp, value double, median double, spread double, kind string")


def _sorted_out(readings: DataFrame, factor: float) -> DataFrame:
    jumps = F.col("metric") == "proximity"
    marked = glitches.mark_glitches(readings.filter(~jumps), factor)
    both = marked.unionByName(readings.filter(jumps), allowMissingColumns=True)
    kind = F.when(F.col("glitch"), F.lit("glitch")).otherwise(F.lit("clean"))
    return with_event_date(both.withColumn("kind", kind).drop("glitch"))


def clean_history(spark: SparkSession, out: str) -> DataFrame:
    """The readings that ``glitch_cleaning_job`` kept in the history below ``out``."""
    rows = read_dates(spark, f"{out}/daily", f"{_MARKED}, event_date date")
    return rows.filter(F.col("kind") == "clean").drop("kind", "event_date", "median", "spread")


def co2_forecast_job(spark: SparkSession, root: str, out: str | None = None,
                     start: dt.datetime = dt.datetime(2026, 5, 9, tzinfo=dt.timezone.utc),
                     horizon_s: int = 900) -> DataFrame:
    """Forecast each device's CO2, learned from all readings before ``start``, and warn ahead.

    The model is stored below ``out/model``; a later run with the same ``start`` and horizon uses it
    again. ``out/errors`` gets the errors of the forecasts and, to compare, of the values themselves.
    """
    out = out or new_run_dir(spark, "co2_forecast_job")
    horizon_ms = horizon_s * 1000
    key = f"start={int(start.timestamp())}-horizon={horizon_s}"
    columns = [*MESSAGE_KEY, "device_id", "ts", "value"]

    def co2(where) -> DataFrame:
        messages = read_table(spark, root, "messages").filter(where)
        return queries._series(queries.ingest.ingest_payloads(messages), "SCD41", "co2").select(*columns)

    stored = latest_version(spark, f"{out}/model/{key}")
    if stored is None:
        model = forecast.learn(co2(F.col("timestamp") < F.lit(start)), horizon_ms)
        write_version(spark.createDataFrame([(model.low, model.high, model.intercept, model.weights)],
                                            "low double, high double, intercept double, weights array<double>"),
                      f"{out}/model/{key}", 0)
    else:
        model = forecast.Model(**stored.first().asDict())

    # Means at the start look back at readings before it.
    earliest = start - dt.timedelta(milliseconds=forecast.REACH_MS)
    pairs = forecast.with_later_value(co2(F.col("timestamp") >= F.lit(earliest)), model.low, model.high, horizon_ms)
    rows = (pairs.filter(F.col("ts") >= F.lit(start)).withColumn("forecast", model.forecast())
            .select(*columns, "target_ts", "actual", "forecast", (F.col("forecast") > queries.CO2_THRESHOLD).alias("warn")))
    number = max(recorded(spark, f"{out}/forecasts"), default=-1) + 1
    write_version(rows, f"{out}/forecasts", number)
    written = latest_version(spark, f"{out}/forecasts", rows.schema)
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col(guess) - F.col("actual"), 2)))
    write_version(written.agg(F.count("*").alias("rows"), rmse("forecast").alias("forecast_error"),
                              rmse("value").alias("value_error")), f"{out}/errors", number)
    return written


def device_erasure_job(spark: SparkSession, root: str, out: str | None = None,
                       devices: Sequence[str] = ("d0000000",)) -> DataFrame:
    """Copy every stored table without the rows that name one of the devices, and report what went.

    The copies lie in the folder ``tables`` of a new ``out`` and can be read like the tables themselves. All other
    rows and all columns stay as they are. A copy that still names a device is an error.
    """
    out = out or new_run_dir(spark, "device_erasure_job")
    report = []
    for name, columns in erasure.NAMING_COLUMNS.items():
        table, copy = spark.read.parquet(table_path(root, name)), table_path(f"{out}/tables", name)
        named = erasure.names_device(columns, devices)
        table.filter(~named).write.parquet(copy)
        kept = spark.read.schema(table.schema).parquet(copy).agg(
            F.count("*").alias("rows"), F.count_if(named).alias("named")).first()
        if kept.named:
            raise RuntimeError(f"{kept.named} rows of {copy} still name an erased device")
        before = table.count()
        report.append((name, before, before - kept.rows))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_removed long").coalesce(1)
