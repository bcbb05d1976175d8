"""Raw register frames to calibrated values."""

from __future__ import annotations

import pytest

from fleetlens.operators import calibration
from tests.helpers import at

FRAME_DDL = ("device_id string, ts timestamp, seq long, light binary, prs binary, tmp binary, "
             "light_prox binary, air binary, polls array<binary>")
CAL_DDL = "device_id string, ts timestamp, coef binary, osr_p int, osr_t int"
COEF = bytes.fromhex("0C8EFC13880F3CB0F83003E8E0C00064FC18")


def _frame(seq, light=None, prs=None, tmp=None, lp=None, air=None, polls=(b"\x80\x06\x00",),
           t=10.0, device="d1"):
    h = lambda x: None if x is None else bytes.fromhex(x)
    return (device, at(t), seq, h(light), h(prs), h(tmp), h(lp), h(air), list(polls))


def test_light_values(spark):
    df = spark.createDataFrame([_frame(1, light="0078"), _frame(2, light="FFFF"),
                                _frame(3, light="00"), _frame(4)], FRAME_DDL)
    got = {r.seq: r.lux for r in calibration.calibrate_light(df).collect()}
    assert got == {1: 100.0, 2: 65535 / 1.2, 3: None, 4: None}


def test_coefficients_and_pressure(spark):
    cals = spark.createDataFrame([("d1", at(0), COEF, 0, 0), ("d1", at(0), COEF, 0, 0),
                                  ("d2", at(0), COEF[:17], 0, 0)], CAL_DDL)
    table = calibration.calibration_table(cals).collect()
    assert len(table) == 1
    row = table[0]
    assert (row.c0, row.c1, row.c00, row.c10, row.c01, row.c11, row.c20, row.c21, row.c30) == \
        (200, -260, 80000, -50000, -2000, 1000, -8000, 100, -1000)
    frames = spark.createDataFrame([_frame(1, prs="FC0000", tmp="020000"),
                                    _frame(2, prs="FC00", tmp="020000"),
                                    _frame(3, prs="FC0000", tmp="020000", device="d9")], FRAME_DDL)
    got = {r.seq: (r.pressure_pa, r.temperature_c)
           for r in calibration.calibrate_pressure(frames, cals).collect()}
    assert got[1] == pytest.approx((102506.25, 35.0))
    assert got[2][0] is None and got[2][1] == pytest.approx(35.0)
    assert got[3] == (None, None)


def test_calibration_in_effect(spark):
    # Two calibrations with different oversampling; frames before, between and after.
    cals = spark.createDataFrame([("d1", at(100), COEF, 0, 0), ("d1", at(200), COEF, 1, 1)],
                                 CAL_DDL)
    frames = spark.createDataFrame([_frame(1, prs="FC0000", tmp="020000", t=50),
                                    _frame(2, prs="FC0000", tmp="020000", t=150),
                                    _frame(3, prs="FC0000", tmp="020000", t=200)], FRAME_DDL)
    got = {r.seq: r.temperature_c for r in
           calibration.calibrate_pressure(frames, cals).collect()}
    t1 = 131072 / 1572864
    assert got[1] == pytest.approx(35.0) and got[2] == pytest.approx(35.0)
    assert got[3] == pytest.approx(100 - 260 * t1)


@pytest.mark.parametrize("hexframe,prox,lux", [
    ("FFFFE8030000", 4095, 771.43), ("0000E803C201", 0, 1477.76), ("0000E8038002", 0, 290.63),
    ("0000E8035203", 0, 0.0), ("000000000100", 0, 0.0), ("0000E803", None, None),
])
def test_light_proximity(spark, hexframe, prox, lux):
    df = spark.createDataFrame([_frame(1, lp=hexframe)], FRAME_DDL)
    row = calibration.calibrate_light_proximity(df).first()
    assert (row.proximity, row.lux) == (prox, lux)


def test_air_quality(spark):
    df = spark.createDataFrame([_frame(1, air="01F4006667005EB900"), _frame(2, air="01F4006667005E"),
                                _frame(3)], FRAME_DDL)
    got = {r.seq: (r.valid, r.co2, r.temperature, r.humidity)
           for r in calibration.calibrate_air_quality(df).collect()}
    assert got == {1: (True, 500, 25.0, 37.0), 2: (False, None, None, None)}


@pytest.mark.parametrize("polls,ready", [
    ([b"\x80\x06\x00"], True), ([b"\x80\x08\x00"], False), ([], False),
    ([b"\x80\x08\x00"] * 10 + [b"\x80\x06\x00"], False),
    ([b"\x80\x08\x00"] * 9 + [b"\x80\x06\x00"], True), ([b"\x80"], False),
])
def test_ready_gate(spark, polls, ready):
    df = spark.createDataFrame([_frame(1, polls=polls)], FRAME_DDL)
    assert calibration.ready_gate(df).count() == (1 if ready else 0)


def test_frame_readings_skip_nulls(spark):
    cals = spark.createDataFrame([("d1", at(0), COEF, 0, 0)], CAL_DDL)
    df = spark.createDataFrame([_frame(1, light="0078", air="01F4006667005EB900"),
                                _frame(1, light="0078", air="01F4006667005EB900"),
                                _frame(2, light="0078", polls=[b"\x80\x08\x00"])], FRAME_DDL)
    got = sorted((r.sensor, r.metric, r.value)
                 for r in calibration.frame_readings(df, cals).collect())
    assert got == [("BH1750", "illumination", 100.0), ("SCD41", "co2", 500.0),
                   ("SCD41", "humidity", 37.0), ("SCD41", "temperature", 25.0)]
