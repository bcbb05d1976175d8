"""Daily tables, forecasts and the removal of devices from stored telemetry."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import exposure, forecast, glitches, grid
from fleetlens.operators.erasure import names_device
from fleetlens.plans import datasets, queries
from fleetlens.plans.landing import latest_version, read_versions
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table
from tests.helpers import at, in_parts

READING = ("topic string, partition int, offset long, device_id string, sensor string, metric string, "
           "ts timestamp, value double")


def _co2(spark, points, device="d1"):
    """CO2 readings from ``(seconds, value)``, offsets in the order given."""
    rows = [("t", 0, i, device, "SCD41", "co2", at(s), float(v)) for i, (s, v) in enumerate(points)]
    return spark.createDataFrame(rows, READING)


@pytest.mark.parametrize("name", ["readings_grid_job", "co2_exposure_job", "glitch_cleaning_job"])
def test_late_readings_correct_the_stored_dates(spark, sf0001, name):
    """Input arrives in halves drawn at random, so the second run brings readings from before."""
    job, out = getattr(datasets, name), new_run_dir(spark, "test_daily")
    whole = sorted(map(str, job(spark, sf0001).collect()))
    for part in (range(5), range(5, 10)):
        in_parts(spark, sf0001, "messages", f"{out}/tables", part)
        rows = sorted(map(str, job(spark, f"{out}/tables", f"{out}/job").collect()))
    assert rows == whole
    before = read_versions(spark, f"{out}/job/daily").count()
    assert sorted(map(str, job(spark, f"{out}/tables", f"{out}/job").collect())) == whole
    assert read_versions(spark, f"{out}/job/daily").count() == before


def test_grid_looks_back_five_minutes_only(spark):
    rows = grid.minute_grid(_co2(spark, [(60, 1), (60, 2), (90, 3), (1000.5, 4)])).orderBy("ts").collect()
    assert [((r.ts.replace(tzinfo=dt.timezone.utc) if r.ts.tzinfo else r.ts.astimezone(dt.timezone.utc)) - at(0)).seconds
            for r in rows] == [60, 120, 180, 240, 300, 360, 1020, 1080, 1140, 1200, 1260]
    assert [r.co2 for r in rows] == [2, 3, 3, 3, 3, 3, 4, 4, 4, 4, 4]
    assert all(r.humidity is None for r in rows)


def test_exposure_joins_stretches_across_hours_and_cuts_them_at_midnight(spark):
    # Every 100 s above the threshold from 22:50 to 00:10, but for one reading at 23:30.
    start = 22 * 3600 + 50 * 60
    points = [(start + 100 * i, 600 if i == 24 else 800) for i in range(49)]
    first, second = exposure.daily_exposure(_co2(spark, points)).orderBy("day").collect()
    assert (first.covered_s, first.above_s, first.longest_above_s) == (4200, 4100, 2400)
    assert (second.covered_s, second.above_s, second.longest_above_s) == (900, 900, 900)
    assert math.isclose(first.mean_co2, (4100 * 800 + 100 * 600) / 4200)


def test_exposure_of_ties_and_of_levels_never_above(spark):
    row = exposure.daily_exposure(_co2(spark, [(0, 900), (0, 500), (50, 700)])).first()
    assert (row.covered_s, row.above_s, row.longest_above_s) == (350, 0, 0)


def test_glitches_need_a_group_and_grow_fewer_with_the_factor(spark, sf0001):
    jump = [(0, 10), (30, 11), (60, 500), (90, 10), (120, 12)]
    found = glitches.mark_glitches(_co2(spark, jump)).filter("glitch").collect()
    assert [(r.value, r.median, r.spread) for r in found] == [(500, 11, 1)]
    assert glitches.mark_glitches(_co2(spark, jump[:4])).filter("glitch").isEmpty()
    assert glitches.mark_glitches(_co2(spark, [(s, 7) for s in range(9)]), 0.0).filter("glitch").isEmpty()
    readings = queries.ingest_payloads(spark, sf0001)
    key = ["topic", "partition", "offset"]
    many, few = (glitches.mark_glitches(readings, f).filter("glitch").select(*key) for f in (4.0, 12.0))
    assert few.subtract(many).isEmpty() and few.count() < many.count()


def test_each_reading_is_a_glitch_or_clean(spark, sf0001):
    out = new_run_dir(spark, "test_clean")
    found = datasets.glitch_cleaning_job(spark, sf0001, out)
    clean = datasets.clean_history(spark, out)
    columns = ["topic", "partition", "offset", "ts", "value"]
    both = clean.select(*columns).unionByName(found.select(*columns))
    every = queries.ingest_payloads(spark, sf0001).select(*columns)
    assert sorted(map(str, both.collect())) == sorted(map(str, every.collect()))


def test_forecasts_beat_the_value_itself_and_the_model_is_kept(spark, data_dir):
    out = new_run_dir(spark, "test_forecast")
    folder = f"{data_dir}/sf0.1"
    rows = datasets.co2_forecast_job(spark, folder, out)
    errors = latest_version(spark, f"{out}/errors").first()
    assert errors.rows == rows.count() > 1000 and errors.forecast_error < errors.value_error
    assert rows.filter(F.isnan("forecast") | F.col("forecast").isNull()).isEmpty()
    model = read_versions(spark, f"{out}/model/start={int(dt.datetime(2026, 5, 9, tzinfo=dt.timezone.utc).timestamp())}-horizon=900")
    again = datasets.co2_forecast_job(spark, folder, out)
    assert model.count() == 1 and again.exceptAll(rows).isEmpty()


def test_later_readings_do_not_touch_features(spark):
    points = [(10 * i, 500 + i % 7) for i in range(400)]
    changed = [(s, v if s <= 2000 else 5000) for s, v in points]
    features = [forecast.with_later_value(_co2(spark, p), 0.0, 1e4, 900_000)
                .filter(F.col("ts") <= F.lit(at(2000))).select("ts", *forecast.FEATURES) for p in (points, changed)]
    assert features[0].count() == 201 and features[0].exceptAll(features[1]).isEmpty()


def test_a_forecast_without_training_is_the_value(spark):
    model = forecast.learn(_co2(spark, []), 900_000)
    rows = forecast.with_later_value(_co2(spark, [(0, 600), (900, 1), (905, 2), (1830, 3)]), model.low, model.high, 900_000)
    got = rows.orderBy("ts").select("value", "actual", model.forecast().alias("forecast")).collect()
    # The reading after 900 s has its next one 930 s later, just too late.
    assert [tuple(r) for r in got] == [(600, 1, 600), (2, 3, 2)]


@pytest.mark.parametrize("text, named", [
    (b"d7", True), (b"a-d7-b", True), (b"xd7", False), (b"d70", False), (b"D7", False), (b"d7_1", True),
    ("éd7".encode(), False), ("d7٣".encode(), False), ("\U0001d41ad7".encode(), False), ("d7\U0001d41a".encode(), False),
    (b"\xc3d7\xff", True), (b"xd7 d7", True), (b"line\nd7\n", True), (b"a.b", True), (b"aXb", False), (None, False)])
def test_what_names_a_device(spark, text, named):
    row = spark.createDataFrame([(text,)], "value binary")
    assert row.select(names_device(["value"], ["d7", "a.b", ""])).first()[0] is named


def test_erased_copies_keep_all_other_rows(spark, odd_dir):
    out = new_run_dir(spark, "test_erasure")
    report = {r.table_name: r for r in datasets.device_erasure_job(spark, odd_dir, out).collect()}
    assert len(report) == 7 and all(0 <= r.rows_removed <= r.rows_before for r in report.values())
    frames = read_table(spark, odd_dir, "frames").filter(~F.col("device_id").contains("d0000000"))
    assert frames.exceptAll(read_table(spark, f"{out}/tables", "frames")).isEmpty()
    again = datasets.device_erasure_job(spark, f"{out}/tables")
    assert again.agg(F.sum("rows_removed")).first()[0] == 0
    nobody = datasets.device_erasure_job(spark, odd_dir, devices=[])
    assert nobody.agg(F.sum("rows_removed")).first()[0] == 0
