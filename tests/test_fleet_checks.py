"""Late arrival, disagreeing sensors, unanswered flags and recalibrations, on small rows."""

from __future__ import annotations

import pytest

from fleetlens.operators import calibration
from tests.helpers import at
from tests.test_calibration import CAL_DDL, COEF, FRAME_DDL, _frame

READINGS = ("topic string, partition int, offset long, device_id string, sensor string, "
            "metric string, ts timestamp, value double")


def _readings(spark, rows):
    """Rows of offset, device, sensor, metric, second and value on one topic a sensor."""
    return spark.createDataFrame([(f"t-{d}-{s}", 0, o, d, s, m, at(t), v) for o, d, s, m, t, v in rows],
                                 READINGS)


def test_recalibration_changes(spark):
    higher = COEF[:3] + (int.from_bytes(COEF[3:8], "big") + (150 << 20)).to_bytes(5, "big") + COEF[8:]
    calibrations = spark.createDataFrame(
        [("d1", at(0), COEF, 0, 0), ("d1", at(50), COEF, 0, 0), ("d1", at(90), higher, 0, 0),
         ("d2", at(0), COEF, 0, 0), ("d2", at(5), COEF, 0, 0)], CAL_DDL)
    frames = spark.createDataFrame([_frame(1, prs="FC0000", tmp="020000"), _frame(2, prs="FC0000"),
                                    _frame(3, prs="010000", tmp="020000", t=99.0)], FRAME_DDL)
    got = calibration.calibration_drift(frames, calibrations).orderBy("device_id", "ts").collect()
    assert [tuple(r)[3:] for r in got] == [
        (2, 0.0, 0.0, False), (2, 150.0, 150.0, True), (0, None, None, None)]
