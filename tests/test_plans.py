"""Physical plans: stateless and aggregate queries stay on the JVM, nothing is
funnelled into a single partition, and ordered windows are split by time."""

from __future__ import annotations

import contextlib
import io

import pytest

from fleetlens.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")

JVM_ONLY = ["ingest_payloads", "ingest_lenient", "event_time", "message_envelope",
            "series_dispatch", "series_key", "sliding_stats_5m", "sliding_stats_30s",
            "tumbling_stats_hourly", "active_devices_approx", "stats_to_topics",
            "stats_summary_line", "trailing_mean", "threshold_changes", "consecutive_pattern",
            "calibrate_pressure", "frame_readings", "samples_to_readings", "route_messages",
            "relay_readings", "actuator_state", "actuator_mode_changes", "ready_gate",
            "ingest_rejects_report", "ingest_quality_by_topic"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    assert not [n for n in PYTHON_NODES if n in plan], plan
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["trailing_mean", "threshold_changes", "consecutive_pattern",
                                  "throttled_mean", "actuator_mode_changes"])
def test_ordered_windows_are_split_by_time(spark, sf0001, name):
    plan = _plan(getattr(queries, name)(spark, sf0001))
    windows = [line for line in plan.splitlines() if "Window [" in line and "windowspecdefinition(" in line]
    assert windows
    for line in windows:
        spec = line.split("windowspecdefinition(", 1)[1]
        partition_part = spec.split(" ASC", 1)[0]
        # Per-chunk windows partition by device and chunk; the carry window
        # over the small per-chunk table partitions by device and orders by chunk.
        assert "_chunk" in partition_part, line


def test_pushdown_reaches_the_scan(spark, sf0001):
    plan = _plan(queries.source_topics(spark, sf0001))
    assert "PushedFilters: [In(topic, [lab7-sensors-d0000000-BH1750-illumination" in plan
    pruned = _plan(queries.calibrate_light(spark, sf0001))
    assert "ReadSchema: struct<device_id:string,ts:timestamp,seq:bigint,light:binary>" in pruned
