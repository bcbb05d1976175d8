"""Convert logged raw register frames into calibrated measurements.

Each converter is a projection over the frame table; the only join is the
as-of match of pressure frames to the calibration in effect, which is an
equi-join on the device with a validity interval, so every frame matches at
most one calibration row without a post-join window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.binary import byte_at, signed, uint_be, uint_le16
from fleetlens.functions.numbers import round2
from fleetlens.sources.tables import distinct_records

# Pressure scale factors, indexed by the oversampling setting (0-7).
PRESSURE_SCALES = [524288, 1572864, 3670016, 7864320, 253952, 516096, 1040384, 2088960]
# Temperature scale factors, indexed by the oversampling setting (0-7).
TEMPERATURE_SCALES = [524288, 1572864, 3670016, 7864320, 524288, 1572864, 3670016, 7864320]

# Calibration coefficients packed in 18 bytes: name and width in bits, in order.
COEFFICIENT_LAYOUT = [("c0", 12), ("c1", 12), ("c00", 20), ("c10", 20), ("c01", 16),
                      ("c11", 16), ("c20", 16), ("c21", 16), ("c30", 16)]

# Piecewise illuminance of the light/proximity sensor: ratio limit, ch0 and ch1 factors.
LUX_PIECES = [(0.45, 1.7743, 0.0), (0.64, 4.2785, -1.9548), (0.85, 0.5926, 0.1185)]
LUX_DIVISOR = 2.3

# Light sensor: counts per lux.
LIGHT_COUNTS_PER_LUX = 1.2

FRAME_ID = ["seq", "device_id", "ts"]


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per frame ``seq``; repeated rows are copies."""
    return distinct_records(frames)


def _sized(data: Column, size: int) -> Column:
    return data.isNotNull() & (F.length(data) == F.lit(size))


def light_lux(light: Column) -> Column:
    """Lux of a two-byte light frame: big-endian count / 1.2, null if malformed."""
    return F.when(_sized(light, 2),
                  uint_be(F.hex(light), 0, 2) / F.lit(LIGHT_COUNTS_PER_LUX))


def calibrate_light(frames: DataFrame) -> DataFrame:
    return frames.select(*FRAME_ID, light_lux(F.col("light")).alias("lux"))


def _proximity_parts(data: Column) -> tuple[Column, Column, Column]:
    h = F.hex(data)
    return uint_le16(h, 0), uint_le16(h, 2), uint_le16(h, 4)


def proximity_count(data: Column) -> Column:
    ps, _, _ = _proximity_parts(data)
    return F.when(_sized(data, 6), ps.bitwiseAND(F.lit(0xFFF)))


def proximity_lux(data: Column) -> Column:
    """Piecewise lux of a light/proximity frame, rounded to two places.

    A ratio exactly on a limit takes the next piece; lux is 0 when ch0 is 0
    or the ratio reaches the last limit.
    """
    _, ch0, ch1 = _proximity_parts(data)
    ratio = ch1.cast("double") / ch0.cast("double")
    raw = F.lit(0.0)
    for limit, k0, k1 in reversed(LUX_PIECES):
        raw = F.when(ratio < F.lit(limit), ch0 * F.lit(k0) + ch1 * F.lit(k1)).otherwise(raw)
    raw = F.when(ch0 == 0, F.lit(0.0)).otherwise(raw)
    return F.when(_sized(data, 6), round2(raw / F.lit(LUX_DIVISOR)))


def calibrate_light_proximity(frames: DataFrame) -> DataFrame:
    data = F.col("light_prox")
    return frames.select(*FRAME_ID, proximity_count(data).alias("proximity"),
                         proximity_lux(data).alias("lux"))


def calibrate_air_quality(frames: DataFrame) -> DataFrame:
    """CO2 (ppm), temperature (C) and humidity (%) of nine-byte air frames.

    ``valid`` is false for any other length, with null measurements; frames
    without an air value give no row.
    """
    air = F.col("air")
    h = F.hex(air)
    ok = F.length(air) == F.lit(9)
    return (frames.filter(air.isNotNull())
            .select(*FRAME_ID, ok.alias("valid"),
                    F.when(ok, uint_be(h, 0, 2)).alias("co2"),
                    F.when(ok, round2(F.lit(-45.0) + F.lit(175.0) * uint_be(h, 3, 2)
                                      / F.lit(65536.0))).alias("temperature"),
                    F.when(ok, round2(F.lit(100.0) * uint_be(h, 6, 2)
                                      / F.lit(65536.0))).alias("humidity")))


def ready_flag(polls: Column, max_polls: int = 10) -> Column:
    """True when one of the first ``max_polls`` status replies reports ready.

    A reply is ready when it has at least two bytes and byte 1 AND 7 is > 0.
    """
    return F.exists(F.slice(polls, 1, max_polls),
                    lambda p: (F.length(p) >= 2) & (byte_at(p, 1).bitwiseAND(F.lit(7)) > 0))


def ready_gate(frames: DataFrame) -> DataFrame:
    return frames.filter(ready_flag(F.col("polls")))


def calibration_table(calibrations: DataFrame) -> DataFrame:
    """Nine signed coefficients per distinct ``(device_id, ts)`` calibration.

    The 18 bytes are one 144-bit big-endian string cut into the fields of
    ``COEFFICIENT_LAYOUT``; rows with another length give no row.
    """
    h = F.hex(F.col("coef"))
    fields = []
    bit = 0
    for name, width in COEFFICIENT_LAYOUT:
        # Read the whole bytes spanning the field, then shift and mask.
        first, last = bit // 8, (bit + width - 1) // 8
        span = uint_be(h, first, last - first + 1)
        right = (last + 1) * 8 - (bit + width)
        value = F.shiftright(span, right).bitwiseAND(F.lit((1 << width) - 1))
        fields.append(signed(value, width).alias(name))
        bit += width
    return (distinct_records(calibrations)
            .filter(F.length("coef") == F.lit(18))
            .select("device_id", "ts", *fields, "osr_p", "osr_t"))


def calibration_intervals(table: DataFrame) -> DataFrame:
    """Validity interval of each calibration: from its time to the next one.

    The device's earliest calibration also covers all earlier frames. Runs
    per device over the small calibration table.
    """
    w = Window.partitionBy("device_id").orderBy("ts")
    return (table
            .withColumn("_from", F.when(F.row_number().over(w) > 1, F.col("ts")))
            .withColumn("_until", F.lead("ts").over(w)))


def _scale(values: list[int], osr: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                        F.pmod(osr, F.lit(8)) + F.lit(1))


def attach_calibration(frames: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Frames with the coefficients of the calibration in effect (null if none).

    A frame uses its device's latest calibration at or before the frame,
    else the earliest one. The join condition is an equality on the device
    plus the validity interval, so each frame matches at most one row and
    Catalyst can plan a broadcast hash join when the calibration table is
    within the broadcast threshold, and a sort-merge join otherwise.
    """
    cal = calibration_intervals(calibration_table(calibrations)).select(
        F.col("device_id").alias("_cal_device"), "_from", "_until",
        *[name for name, _ in COEFFICIENT_LAYOUT], "osr_p", "osr_t")
    cond = ((frames["device_id"] == cal["_cal_device"])
            & (cal["_from"].isNull() | (frames["ts"] >= cal["_from"]))
            & (cal["_until"].isNull() | (frames["ts"] < cal["_until"])))
    return frames.join(cal, cond, "left")


def _scaled() -> tuple[Column, Column]:
    """Pressure and temperature words over the scale factors of their oversampling."""
    p_raw = signed(uint_be(F.hex(F.col("prs")), 0, 3), 24)
    t_raw = signed(uint_be(F.hex(F.col("tmp")), 0, 3), 24)
    return (p_raw / _scale(PRESSURE_SCALES, F.col("osr_p")),
            t_raw / _scale(TEMPERATURE_SCALES, F.col("osr_t")))


def _pressure(c: dict[str, Column], p: Column, t: Column) -> Column:
    return (c["c00"] + p * (c["c10"] + p * (c["c20"] + p * c["c30"]))
            + t * c["c01"] + t * p * (c["c11"] + p * c["c21"]))


def _compensated() -> tuple[Column, Column]:
    p, t = _scaled()
    c = {name: F.col(name) for name, _ in COEFFICIENT_LAYOUT}
    pressure = _pressure(c, p, t)
    temperature = c["c0"] / F.lit(2.0) + c["c1"] * t
    has_cal = F.col("_cal_device").isNotNull()
    t_ok = has_cal & _sized(F.col("tmp"), 3)
    p_ok = t_ok & _sized(F.col("prs"), 3)
    return F.when(p_ok, pressure), F.when(t_ok, temperature)


def calibrate_pressure(frames: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Compensated pressure (Pa) and temperature (C) per frame, not rounded."""
    joined = attach_calibration(frames.select(*FRAME_ID, "prs", "tmp"), calibrations)
    pressure, temperature = _compensated()
    return joined.select(*FRAME_ID, pressure.alias("pressure_pa"),
                         temperature.alias("temperature_c"))


def calibration_drift(frames: DataFrame, calibrations: DataFrame, limit: float = 100.0) -> DataFrame:
    """How much each recalibration changes its device's pressures.

    Pressure is linear in the coefficients, so a frame's change is the pressure by the differences
    of new and previous coefficients. All frames of the device count, whatever their time. A mean
    change of over ``limit`` Pa either way is suspicious. Only recalibrations are joined to
    frames, and a device has few.
    """
    names = [name for name, _ in COEFFICIENT_LAYOUT]
    w = Window.partitionBy("device_id").orderBy("ts")
    steps = (calibration_table(calibrations)
             .select("device_id", "ts", F.lag("ts").over(w).alias("previous_ts"),
                     *[(F.col(n) - F.lag(n).over(w)).alias(n) for n in names])
             .filter(F.col("previous_ts").isNotNull()))
    p, t = _scaled()
    measured = (attach_calibration(frames.select(*FRAME_ID, "prs", "tmp"), calibrations)
                .filter(_sized(F.col("prs"), 3) & _sized(F.col("tmp"), 3))
                .select("device_id", p.alias("_p"), t.alias("_t"))
                .filter(F.col("_p").isNotNull() & F.col("_t").isNotNull()))
    change = _pressure({n: F.col(n) for n in names}, F.col("_p"), F.col("_t"))
    changes = (measured.join(steps, "device_id").withColumn("_change", change)
               .groupBy("device_id", "ts")
               .agg(F.count(F.lit(1)).alias("frames"), F.avg("_change").alias("mean_change_pa"),
                    F.max(F.abs("_change")).alias("max_change_pa")))
    return steps.join(changes, ["device_id", "ts"], "left").select(
        "device_id", "ts", "previous_ts", F.coalesce("frames", F.lit(0)).cast("long").alias("frames"),
        "mean_change_pa", "max_change_pa", (F.abs("mean_change_pa") > F.lit(limit)).alias("suspicious"))


# (column, sensor, metric) of every reading a frame yields.
FRAME_SERIES = [
    ("bh_lux", "BH1750", "illumination"),
    ("rpr_lux", "RPR0521RS", "illumination"),
    ("proximity", "RPR0521RS", "proximity"),
    ("dps_temp", "DPS310", "temperature"),
    ("pressure", "DPS310", "air_pressure"),
    ("co2", "SCD41", "co2"),
    ("scd_temp", "SCD41", "temperature"),
    ("humidity", "SCD41", "humidity"),
]


def frame_measurements(frames: DataFrame, calibrations: DataFrame) -> DataFrame:
    """One wide row per frame with its eight calibrated measurements."""
    joined = attach_calibration(frames, calibrations)
    pressure, temperature = _compensated()
    lp = F.col("light_prox")
    air = F.col("air")
    h = F.hex(air)
    air_ok = F.length(air) == F.lit(9)
    return joined.select(
        *FRAME_ID,
        round2(light_lux(F.col("light"))).alias("bh_lux"),
        proximity_lux(lp).alias("rpr_lux"),
        proximity_count(lp).cast("double").alias("proximity"),
        round2(temperature).alias("dps_temp"),
        round2(pressure).alias("pressure"),
        F.when(air_ok, uint_be(h, 0, 2)).cast("double").alias("co2"),
        F.when(air_ok, round2(F.lit(-45.0) + F.lit(175.0) * uint_be(h, 3, 2)
                              / F.lit(65536.0))).alias("scd_temp"),
        F.when(air_ok, round2(F.lit(100.0) * uint_be(h, 6, 2)
                              / F.lit(65536.0))).alias("humidity"),
    )


def wide_to_readings(wide: DataFrame) -> DataFrame:
    """Unpivot the eight measurement columns into readings; nulls give none."""
    pairs = F.array(*[F.struct(F.lit(sensor).alias("sensor"), F.lit(metric).alias("metric"),
                               F.col(col).alias("value"))
                      for col, sensor, metric in FRAME_SERIES])
    return (wide.select(*FRAME_ID, F.inline(pairs))
            .filter(F.col("value").isNotNull() & ~F.isnan(F.col("value"))))


def frame_readings(frames: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Readings of distinct frames that pass the ready gate."""
    gated = ready_gate(distinct_frames(frames))
    return wide_to_readings(frame_measurements(gated, calibrations))
