"""Parsing of broker records and relay lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlens.operators import ingest
from fleetlens.sources import broker
from tests.helpers import MESSAGE_DDL, message_rows

LINES_DDL = "line string, source string, line_no long"


def _lines(spark, lines):
    return spark.createDataFrame([(l, "f.log", i + 1) for i, l in enumerate(lines)], LINES_DDL)


def test_lenient_and_strict_line_rules(spark):
    # Relay lines made up for the test, covering each check.
    lines = ["lab-sensors-d1-SCD41-co2,1000,701", "lab-sensors-d1-scd41-co2,1000,701",
             "lab-sensors-d1-SCD41-co2-extra,1000,1", "lab-allsensors,1000,1",
             "lab-sensors-d1-co2_threshold-crossed,1000,yes", "lab-sensors-d1-SCD41-co2,1000,1,2",
             "701", "", "﻿lab-sensors-d1-BH1750-illumination, 1000 ,40.75\r",
             "lab-sensors-d1-BH1750-illumination,1000.0,4"]
    out = {r.line_no: r for r in ingest.ingest_lenient(_lines(spark, lines)).collect()}
    assert (out[1].sensor, out[1].metric, out[1].device_id, out[1].value) == ("SCD41", "co2", "d1", 701.0)
    assert out[1].ts == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert out[2].sensor == "scd41"
    assert out[3].metric == "co2"
    assert [out[i].error for i in (4, 5, 6, 7, 8, 10)] == ["topic", "value", "value", "fields",
                                                           "fields", "time"]
    assert out[9].error is None and out[9].value == 40.75
    assert out[4].device_id is None and out[4].ts is None
    strict_ok = ingest.ingest_strict(_lines(spark, lines[:3])).collect()
    assert sorted(r.sensor for r in strict_ok) == ["SCD41", "SCD41", "SCD41"]
    with pytest.raises(PySparkException, match="malformed relay line f.log:4"):
        ingest.ingest_strict(_lines(spark, lines[:4])).collect()


def test_repeated_lines_count_once(spark):
    df = spark.createDataFrame([("a-sensors-d-S-m,1,2", "f", 1)] * 3 + [("x", "f", 2)], LINES_DDL)
    report = ingest.rejects_report(df).collect()
    assert [(r.error, r.rejected, r.total, r.share) for r in report] == [("fields", 1, 2, 0.5)]


def test_payload_readings_rules(spark):
    # Broker records made up for the test.
    rows = message_rows([
        ("lab7-sensors-d1-SCD41-co2", 0, "701", 1),
        ("lab7-sensors-d1-scd41-co2", 0, " 702 ", 2),
        ("lab7-sensors-d1-SCD41-co2-x", 0, "703", 3),
        ("lab7-sensors-d1-SCD41", 0, "704", 4),
        ("lab7-analytics-d1-SCD41-co2", 0, "705", 5),
        ("lab7-sensors-d1-XYZ-co2", 0, "706", 6),
        ("lab7-sensors-d1-SCD41-co2", 0, "nan", 7),
        ("lab7-sensors-d1-SCD41-co2", 0, "7,5", 8),
        ("lab7-sensors-d1-SCD41-co2", 0, None, 9),
        ("lab7-sensors-d1-SCD41-co2", 0, b"\xff70", 10),
        ("lab7-sensors-d1-SCD41-co2", 0, "701", 1),
    ])
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    got = {r.offset: r for r in ingest.ingest_payloads(df).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[2].sensor == "SCD41" and got[2].value == 702.0 and got[3].metric == "co2"
    classified = {r.offset: r.reason for r in
                  ingest.classify_messages(broker.dedup_messages(df)).collect()}
    assert classified == {1: None, 2: None, 3: None, 4: "topic", 5: "topic", 6: "topic",
                          7: "value", 8: "value", 9: "value", 10: "value"}


def test_envelope_replaces_invalid_bytes(spark):
    # Corrupted payload made up for the test.
    payload = b"12\xffab\xe2\x82"
    df = spark.createDataFrame(message_rows([("t", 1.5, payload, 1), ("t", 2, None, 2),
                                             ("t", 1.5, payload, 1)]), MESSAGE_DDL)
    lines = broker.envelope_lines(df).collect()
    assert len(lines) == 1
    expected_ms = 1777852801500
    assert lines[0].line == f"t,{expected_ms}," + payload.decode("utf-8", errors="replace")


def test_topic_pattern_full_match(spark):
    rows = message_rows([("lab7-sensors-d1-SCD41-co2", 0, "1", 1),
                         ("lab7-sensors-d1-analytics-x", 0, "1", 2),
                         ("xlab7-sensors-d1-SCD41-co2", 0, "1", 3),
                         ("lab7-sensors-d1-co2_threshold-crossed", 0, "yes", 4),
                         ("lab7-sensors-d1", 0, "1", 5)])
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    got = sorted(r.offset for r in broker.select_topic_pattern(df).collect())
    assert got == [1, 4]
    named = broker.select_topics(df, ["lab7-sensors-d1-SCD41-co2"]).select("offset").collect()
    assert [r.offset for r in named] == [1]


def test_copies_are_looked_for_only_after_the_shuffle(spark):
    from fleetlens.schemas import MESSAGES
    from fleetlens.sources.tables import distinct_records

    ts = dt.datetime(2026, 5, 4)
    rows = [("lab7-sensors-d1-SCD41-co2", ts, b"500", 0, n) for n in (1, 1, 2)]
    messages = spark.createDataFrame(rows, MESSAGES)
    for distinct in (distinct_records(messages), ingest.ingest_payloads(messages)):
        assert sorted(r.offset for r in distinct.collect()) == [1, 2]
        plan = distinct._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
        assert "Aggregate" in plan and "Aggregate" not in plan.rsplit("Exchange", 1)[1]


def test_partitions_of_compared_records_are_not_merged(spark):
    """So a larger table means more partitions in the session, not more memory for a task."""
    records = spark.createDataFrame(message_rows([("lab-sensors-d1-SCD41-co2", i, "1", i) for i in range(99)]), MESSAGE_DDL)
    number = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for distinct in (ingest.ingest_payloads(records), broker.dedup_messages(records)):
        assert distinct.rdd.getNumPartitions() == number


def test_topics_of_a_series_and_odd_numbers(spark):
    # Records made up for the test.
    rows = [("lab-sensors-d1-Scd41-co2", 0, b" \t+7.5e1\x0b\r\n", 0), ("lab-sensors-d1-SCD41-co2-x", 1, ".5", 1),
            ("lab-sensors-d1-SCD41-co2", 2, "1 2", 2), ("lab-sensors-d1-SCD41-co2", 3, "1f", 3),
            ("lab-sensors-d1-SCD41-co2", 4, b"1\xc2", 4), ("lab-sensors-d1-SCD41-co2", 5, "1,5", 5),
            ("lab-sensors-d1-SCD41-co2", 6, "1e999", 6), ("lab-sensors-d1-SCD41-humidity", 7, "1", 7),
            ("lab-x-d1-SCD41-co2", 8, "1", 8), ("lab-sensors-d1-SCD41", 9, "1", 9)]
    records = spark.createDataFrame(message_rows(rows), MESSAGE_DDL)
    chosen = broker.series_topics(records, [("SCD41", "co2")])
    assert sorted((r.offset, r.value) for r in ingest.payload_readings(chosen).collect()) == [(0, 75.0), (1, 0.5)]
