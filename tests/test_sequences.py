"""Ordered per-device operators, by hand and against plain loops."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import actuator, sequences
from fleetlens.plans import queries
from tests.helpers import at

DDL = ("topic string, partition int, offset long, device_id string, sensor string, "
       "metric string, ts timestamp, value double")


def _series(spark, rows, device="d1", sensor="BH1750", metric="illumination"):
    return spark.createDataFrame(
        [(f"lab7-sensors-{device}-{sensor}-{metric}", 0, i, device, sensor, metric, at(s), v)
         for i, (s, v) in enumerate(rows)], DDL)


# Start close to an hour boundary so the time chunks are crossed.
EDGE = 3600 - 20


def test_trailing_and_throttled_by_hand(spark):
    rows = [(EDGE + 0, 10.0), (EDGE + 30, 20.0), (EDGE + 31, 30.0), (EDGE + 300, 40.0),
            (EDGE + 301, 50.0)]
    df = _series(spark, rows)
    trail = {r.offset: (r.n, r.mean) for r in sequences.trailing_mean(df).collect()}
    assert trail == {0: (1, 10.0), 1: (2, 15.0), 2: (3, 20.0), 3: (4, 25.0), 4: (4, 35.0)}
    thr = {r.offset: r.payload for r in sequences.throttled_mean(df).collect()}
    assert thr == {2: "20.00", 3: "25.00"}


def test_trailing_mean_counts_equal_times(spark):
    df = _series(spark, [(100, 1.0), (100, 2.0), (400, 4.0)])
    got = sorted((r.offset, r.n, r.mean) for r in sequences.trailing_mean(df).collect())
    assert got == [(0, 2, 1.5), (1, 2, 1.5), (2, 3, 7.0 / 3)]


def test_threshold_changes_by_hand(spark):
    df = _series(spark, [(EDGE + i * 10, v) for i, v in enumerate([650.0, 700.0, 701.0, 900.0, 700.0])],
                 sensor="SCD41", metric="co2")
    flags = sequences.threshold_flag(df)
    changes = sequences.value_changes(flags, ["device_id"], ["ts", "topic", "partition", "offset"],
                                      "flag").orderBy("ts").collect()
    assert [(r.offset, r.flag) for r in changes] == [(0, "no"), (2, "yes"), (4, "no")]


def test_changes_carry_across_silent_hours(spark):
    df = _series(spark, [(0, 800.0), (3 * 3600 + 5, 900.0), (7 * 3600, 100.0)],
                 sensor="SCD41", metric="co2")
    flags = sequences.threshold_flag(df)
    changes = sequences.value_changes(flags, ["device_id"], ["ts", "offset"], "flag").collect()
    assert sorted(r.offset for r in changes) == [0, 2]


@pytest.mark.parametrize("rows,expected", [
    ([("p", EDGE + 0, 6), ("p", EDGE + 5, 6), ("p", EDGE + 9, 6)], [0, 1]),
    ([("p", EDGE + 0, 6), ("p", EDGE + 9.999, 6)], [0]),
    ([("p", EDGE + 0, 6), ("p", EDGE + 10, 6)], []),
    ([("p", EDGE + 0, 5), ("p", EDGE + 1, 6)], []),
    ([("p", EDGE + 0, 6), ("c", EDGE + 1, 800), ("p", EDGE + 2, 6)], []),
    ([("p", EDGE + 0, 6), ("o", EDGE + 1, 6), ("p", EDGE + 2, 6)], [0]),
])
def test_adjacent_proximity_pairs(spark, rows, expected):
    data = []
    for i, (kind, s, v) in enumerate(rows):
        device = "d2" if kind == "o" else "d1"
        metric = "co2" if kind == "c" else "proximity"
        sensor = "SCD41" if kind == "c" else "RPR0521RS"
        data.append((f"t-{device}", 0, i, device, sensor, metric, at(s), float(v)))
    df = spark.createDataFrame(data, DDL)
    got = sorted(r.first_offset for r in queries._proximity_matches(df).collect())
    assert got == expected


def _throttle_loop(rows, gap_ms=30_000):
    emitted, ref = [], None
    for key, ms in rows:
        if ref is None:
            ref = ms
        elif ms > ref + gap_ms:
            ref = ms
            emitted.append(key)
    return emitted


def test_throttled_mean_matches_a_plain_loop(spark, sf001):
    light = queries._series(queries._readings(spark, sf001), "BH1750", "illumination")
    rows = light.select("device_id", F.unix_millis("ts").alias("ms"), "topic", "partition",
                        "offset").toPandas().sort_values(["device_id", "ms", "topic", "partition",
                                                          "offset"], kind="mergesort")
    expected = []
    for _, g in rows.groupby("device_id", sort=False):
        expected += _throttle_loop([((r.topic, r.partition, r.offset), r.ms)
                                    for r in g.itertuples(index=False)])
    got = queries.throttled_mean(spark, sf001).select("topic", "partition", "offset").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_throttle_with_dense_chunk_starts(spark):
    # Readings every 7 s across several hour boundaries, with repeated times.
    rows = [(3600 * h - 40 + 7 * i, float(i)) for h in (1, 2) for i in range(20)]
    rows += [(3600 + 2, 99.0), (3600 + 2, 98.0)]
    df = _series(spark, rows)
    ordered = sorted((int(s * 1000), i) for i, (s, _) in enumerate(rows))
    expected = _throttle_loop([(i, ms) for ms, i in ordered])
    got = sorted(r.offset for r in sequences.throttled_mean(df).collect())
    assert got == sorted(expected)


def test_actuator_modes(spark):
    # Commands made up for the test.
    rows = [("d1", at(0), 1, "no"), ("d1", at(1), 2, "yes"), ("d1", at(2), 3, "YES"),
            ("d1", at(3), 4, " yes"), ("d1", at(4), 5, "yes"), ("d1", at(4), 6, None),
            ("d1", at(4), 6, None), ("d2", at(0), 7, "ｙｅｓ")]
    df = spark.createDataFrame(rows, "device_id string, ts timestamp, seq long, payload string")
    state = {r.device_id: (r.seq, r.mode) for r in actuator.actuator_state(df).collect()}
    assert state == {"d1": (6, "off"), "d2": (7, "off")}
    changes = [(r.seq, r.mode) for r in actuator.actuator_mode_changes(df).orderBy("seq").collect()]
    assert changes == [(1, "off"), (2, "blink"), (3, "off"), (5, "blink"), (6, "off"), (7, "off")]


def test_exact_mean_in_trailing_window(spark):
    df = _series(spark, [(0, 20.12), (1, 20.13)])
    means = sorted(r.mean for r in sequences.trailing_mean(df).collect())
    assert Decimal(repr(means[1])) == Decimal("20.125")


def test_chunk_length_changes_nothing(spark, sf0001):
    readings = queries._readings(spark, sf0001).cache()
    order = ["ts", "topic", "partition", "offset"]

    def rows(df, columns):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                      for r in df.select(*columns).collect())

    for chunk_ms in (300_000, 7_200_000):
        assert rows(sequences.trailing_mean(readings, chunk_ms=chunk_ms), [*order, "n", "mean"]) == \
            rows(sequences.trailing_mean(readings), [*order, "n", "mean"])
        flags = sequences.threshold_flag(queries._series(readings, "SCD41", "co2"))
        changes = lambda **c: sequences.value_changes(flags, ["device_id"], order, "flag", **c)
        assert rows(changes(chunk_ms=chunk_ms), [*order, "flag"]) == rows(changes(), [*order, "flag"])


def test_means_of_tiny_and_huge_values(spark):
    for values in ([1e-12, 3e-12], [1e300, 3e300], [0.1, 1e-12]):
        df = _series(spark, list(enumerate(values)))
        last = max(sequences.trailing_mean(df).collect(), key=lambda r: r.ts)
        assert last.mean == pytest.approx(sum(values) / 2, rel=1e-12)


def test_silences(spark):
    hour = 3600
    # Repeated times, exactly the threshold, a silence over several hours, and one still open.
    times = {"a": [0, 0, 300, 601, 5 * hour], "b": [10, 4 * hour]}
    rows = [(k, dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=t))
            for k, own in times.items() for t in own]
    df = spark.createDataFrame(rows, "device_id string, ts timestamp")
    base = dt.datetime(2026, 5, 4)
    got = sorted((r.device_id, (r.last_ts - base).total_seconds(), r.next_ts is None, r.seconds)
                 for r in sequences.silences(df, ["device_id"], 300).collect())
    assert got == [("a", 300, False, 301.0), ("a", 601, False, 5 * hour - 601.0),
                   ("b", 10, False, 4 * hour - 10.0), ("b", 4 * hour, True, 1.0 * hour)]


def test_a_huge_value_leaves_no_trace_once_it_has_left(spark):
    rows = [("d1", "S", "m", at(0), 1e25), ("d1", "S", "m", at(250), 3.0), ("d1", "S", "m", at(400), 1e-12), ("d1", "S", "m", at(800), 1e-12)]
    df = spark.createDataFrame(rows, "device_id string, sensor string, metric string, ts timestamp, value double")
    means = {r.ts.timestamp() - at(0).timestamp(): r.mean for r in sequences.trailing_mean(df).collect()}
    assert means == {0: 1e25, 250: (1e25 + 3) / 2, 400: (3 + 1e-12) / 2, 800: 1e-12}
