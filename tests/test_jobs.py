"""Whole jobs land input exactly once and resume after a stop."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import history, jobs, queries
from fleetlens.plans.landing import read_if_exists, read_versions, recorded
from fleetlens.session import new_run_dir
from fleetlens.sources.tables import read_table
from tests.helpers import in_parts


def test_rerun_on_same_folder_repeats_nothing(spark, sf0001):
    out = new_run_dir(spark, "test_rerun")
    first = jobs.readings_ingest_job(spark, sf0001, out).count()
    second = jobs.readings_ingest_job(spark, sf0001, out).count()
    assert first == second == queries.ingest_payloads(spark, sf0001).count()
    assert os.path.isdir(f"{out}/quarantine")


def _delivered(spark, path):
    return spark.read.parquet(path)


def test_input_added_between_runs_is_read(spark, sf0001):
    out = new_run_dir(spark, "test_added")
    folder = f"{out}/tables"
    in_parts(spark, sf0001, "messages", folder, range(4))
    first = jobs.readings_ingest_job(spark, folder, f"{out}/job").count()
    in_parts(spark, sf0001, "messages", folder, range(4, 10))
    both = jobs.readings_ingest_job(spark, folder, f"{out}/job")
    assert first < both.count() == queries.ingest_payloads(spark, sf0001).count()
    assert both.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_relay_delivers_each_message_once(spark, sf0001):
    out = new_run_dir(spark, "test_relay")
    folder = f"{out}/tables"
    want = queries.route_messages(spark, sf0001).groupBy("direction").count().collect()
    in_parts(spark, sf0001, "mqtt_log", folder, range(5))
    jobs.mqtt_relay_job(spark, folder, f"{out}/job")
    in_parts(spark, sf0001, "mqtt_log", folder, range(5, 10))
    for _ in range(2):
        jobs.mqtt_relay_job(spark, folder, f"{out}/job")
        got = _delivered(spark, f"{out}/job/forwarded")
        assert sorted(got.groupBy("direction").count().collect()) == sorted(want)
        assert got.select("msg_id").distinct().count() == got.count()


FOLLOWING = {
    "rolling_illumination_job": ("messages", ["source_topic", "source_partition", "source_offset"]),
    "co2_threshold_job": ("messages", ["topic", "source_topic", "source_partition", "source_offset"]),
    "co2_actuator_mode": ("messages", ["topic", "source_topic", "source_partition", "source_offset"]),
    "occupancy_alert_job": ("messages", ["first_topic", "first_partition", "first_offset"]),
    "window_stats_job": ("messages", ["topic", "window_end"]),
    "short_window_stats_job": ("lines", ["sensor", "metric", "window_end"]),
}


@pytest.mark.parametrize("name", FOLLOWING)
def test_late_input_is_delivered_as_marked_changes(spark, sf0001, name):
    """Input arrives in halves drawn at random, so the second run brings readings from before."""
    table, keys = FOLLOWING[name]
    job = getattr(jobs, name)
    out = new_run_dir(spark, "test_late")
    whole = sorted(map(str, job(spark, sf0001).collect()))
    for part in (range(5), range(5, 10)):
        in_parts(spark, sf0001, table, f"{out}/tables", part)
        found = sorted(map(str, job(spark, f"{out}/tables", f"{out}/job").collect()))
    assert found == whole
    log = read_versions(spark, f"{out}/job/published/topics")
    kinds = {r.kind: r.n for r in log.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert kinds.get("correction", 0) + kinds.get("withdrawn", 0) > 0 or name == "occupancy_alert_job"
    # A key is first delivered once, or again after it was withdrawn.
    steps = log.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("version", "kind"))).alias("s")).collect()
    for row in steps:
        kinds = [s.kind for s in row.s]
        assert all((k == "first") == (i == 0 or kinds[i - 1] == "withdrawn") for i, k in enumerate(kinds)), kinds
    again = log.count()
    assert sorted(map(str, job(spark, f"{out}/tables", f"{out}/job").collect())) == whole
    assert read_versions(spark, f"{out}/job/published/topics").count() == again


def test_corrections_are_those_of_one_run(spark, sf0001):
    out = new_run_dir(spark, "test_corrections")
    for part in (range(5), range(5, 10)):
        in_parts(spark, sf0001, "messages", f"{out}/tables", part)
        found = jobs.window_corrections_job(spark, f"{out}/tables", f"{out}/job")
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.window_corrections_job(spark, sf0001).collect()))


def test_history_takes_in_new_input_of_every_feed(spark, sf0001):
    out = new_run_dir(spark, "test_history")
    whole = sorted(map(str, history.readings_history_job(spark, sf0001).collect()))
    for part in (range(5), range(4, 10)):  # some rows come twice
        for table in ("messages", "lines", "mqtt_log"):
            in_parts(spark, sf0001, table, f"{out}/tables", part)
        found = history.readings_history_job(spark, f"{out}/tables", f"{out}/job")
    assert sorted(map(str, found.collect())) == whole
    again = history.readings_history_job(spark, f"{out}/tables", f"{out}/job")
    assert sorted(map(str, again.collect())) == whole
    assert all(r.in_broker or r.in_file or r.in_relay for r in again.collect())


def test_stopped_writes_do_not_count(spark, sf0001):
    """What a stop leaves behind: state and deliveries that were written, in part, but not recorded."""
    out = new_run_dir(spark, "test_stopped")
    in_parts(spark, sf0001, "messages", f"{out}/tables", range(6))
    jobs.window_stats_job(spark, f"{out}/tables", f"{out}/job")
    for root in ("news", "published/topics"):
        for path in recorded(spark, f"{out}/job/{root}").values():
            part = spark.read.parquet(path).limit(3)
            part.write.parquet(f"{path.rsplit('/', 1)[0]}/attempt=a0")
    in_parts(spark, sf0001, "messages", f"{out}/tables", range(6, 10))
    found = jobs.window_stats_job(spark, f"{out}/tables", f"{out}/job")
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.window_stats_job(spark, sf0001).collect()))


def test_only_new_messages_are_delivered(spark, sf0001):
    out = new_run_dir(spark, "test_new")
    rows = sorted(map(str, jobs.frame_publish_job(spark, sf0001, out).collect()))
    once = _delivered(spark, f"{out}/topics").count()
    assert sorted(map(str, jobs.frame_publish_job(spark, sf0001, out).collect())) == rows
    assert once == _delivered(spark, f"{out}/topics").count() > 0


def test_unreadable_table_is_an_error(spark):
    out = new_run_dir(spark, "test_unreadable")
    assert read_if_exists(spark, f"{out}/none") is None
    # Made up for the test: a file that is not Parquet.
    spark.createDataFrame([("x",)], "value string").write.text(f"{out}/bad")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        read_if_exists(spark, f"{out}/bad")


def test_actuator_state_table_matches_batch(spark, sf0001):
    got = {r.device_id: (r.seq, r.mode) for r in jobs.actuator_command_job(spark, sf0001).collect()}
    want = {r.device_id: (r.seq, r.mode) for r in queries.actuator_state(spark, sf0001).collect()}
    assert got == want


def test_frame_job_quarantines(spark, sf0001):
    out = new_run_dir(spark, "test_frames")
    readings = jobs.frame_calibration_job(spark, sf0001, out)
    assert readings.count() == queries.frame_readings(spark, sf0001).count()
    (run,) = glob.glob(f"{out}/runs/*")
    not_ready = spark.read.parquet(f"{run}/quarantine/not_ready").count()
    frames = read_table(spark, sf0001, "frames").dropDuplicates(["seq"]).count()
    ready = queries.ready_gate(spark, sf0001).count()
    assert not_ready == frames - ready
    assert os.path.isdir(f"{run}/readings")


def test_window_jobs_resume_without_double_counting(spark, sf0001):
    out = new_run_dir(spark, "test_window_resume")
    first = jobs.window_stats_job(spark, sf0001, out)
    again = jobs.window_stats_job(spark, sf0001, out)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    lines_out = new_run_dir(spark, "test_lines_resume")
    a = jobs.short_window_stats_job(spark, sf0001, lines_out).collect()
    b = jobs.short_window_stats_job(spark, sf0001, lines_out).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == queries.stats_summary_line(spark, sf0001).count()
