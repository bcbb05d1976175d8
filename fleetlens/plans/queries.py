"""Named batch queries over a folder of stored tables.

Every function takes ``(spark, root)`` and returns a lazy DataFrame; nothing
is collected to the driver. Parameters of the underlying operators keep their
defaults here; call the operators directly to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import actuator, calibration, ingest, outputs, relay, samples
from fleetlens.operators import sequences, windows
from fleetlens.schemas import MESSAGE_KEY
from fleetlens.sources import broker
from fleetlens.sources.tables import read_table

# Hit of the occupancy pattern: a proximity reading above this count.
OCCUPANCY_MIN_PROXIMITY = 5.0
# Two hits closer than this (milliseconds) form a match.
OCCUPANCY_HORIZON_MS = 10_000
# CO2 level (ppm) above which the threshold flag is 'yes'.
CO2_THRESHOLD = 700.0


# ------------------------------------------------------------------ readings

def _readings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_payloads(read_table(spark, root, "messages"))


def _series(readings: DataFrame, sensor: str, metric: str) -> DataFrame:
    return readings.filter((F.col("sensor") == F.lit(sensor)) & (F.col("metric") == F.lit(metric)))


def ingest_payloads(spark: SparkSession, root: str) -> DataFrame:
    return _readings(spark, root)


def ingest_lenient(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_lenient(read_table(spark, root, "lines")).select(
        "source", "line_no", "device_id", "sensor", "metric", "ts", "value", "error")


def ingest_strict(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_strict(read_table(spark, root, "lines"))


def event_time(spark: SparkSession, root: str) -> DataFrame:
    return ingest.event_time(read_table(spark, root, "lines"))


def ingest_rejects_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.rejects_report(read_table(spark, root, "lines"))


def ingest_quality_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Share of broker records quarantined per topic, hour and reason."""
    return ingest.quarantine_report(read_table(spark, root, "messages"))


def _line_readings(spark: SparkSession, root: str) -> DataFrame:
    return ingest.good_lines(ingest.ingest_lenient(read_table(spark, root, "lines")))


# ------------------------------------------------------------ broker records

def message_envelope(spark: SparkSession, root: str) -> DataFrame:
    return broker.envelope_lines(read_table(spark, root, "messages"))


def source_topics(spark: SparkSession, root: str) -> DataFrame:
    return broker.select_topics(read_table(spark, root, "messages"))


def source_topic_pattern(spark: SparkSession, root: str) -> DataFrame:
    return broker.select_topic_pattern(read_table(spark, root, "messages"))


def message_dedup(spark: SparkSession, root: str) -> DataFrame:
    return broker.dedup_messages(read_table(spark, root, "messages"))


def series_dispatch(spark: SparkSession, root: str) -> DataFrame:
    r = _readings(spark, root)
    branch = (F.when((F.col("sensor") == "BH1750") & (F.col("metric") == "illumination"),
                     F.lit("illumination"))
              .when((F.col("sensor") == "SCD41") & (F.col("metric") == "co2"), F.lit("co2")))
    return (r.select(*MESSAGE_KEY, "device_id", "ts", "value", branch.alias("branch"))
            .filter(F.col("branch").isNotNull()))


# ------------------------------------------------------------------ windows

def series_key(spark: SparkSession, root: str) -> DataFrame:
    return windows.series_summary(_readings(spark, root))


def sliding_stats_5m(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_stats(_readings(spark, root), ["sensor", "metric"])


def sliding_stats_5m_by_device(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_stats(_readings(spark, root), ["device_id", "sensor", "metric"])


def sliding_stats_30s(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_stats(_line_readings(spark, root), ["sensor", "metric"],
                                 size="30 seconds", slide="10 seconds")


def sliding_stats_30s_by_device(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_stats(_line_readings(spark, root), ["device_id", "sensor", "metric"],
                                 size="30 seconds", slide="10 seconds")


def tumbling_stats_hourly(spark: SparkSession, root: str) -> DataFrame:
    return windows.tumbling_stats(_readings(spark, root), ["device_id", "sensor", "metric"])


def active_devices_approx(spark: SparkSession, root: str) -> DataFrame:
    return (windows.approx_distinct_per_window(_readings(spark, root), ["sensor", "metric"],
                                               "device_id")
            .withColumnRenamed("estimate", "devices"))


def stats_summary_line(spark: SparkSession, root: str) -> DataFrame:
    return outputs.stats_summary_line(sliding_stats_30s(spark, root))


def stats_to_topics(spark: SparkSession, root: str) -> DataFrame:
    return outputs.stats_to_topics(sliding_stats_5m(spark, root))


def stats_split(spark: SparkSession, root: str) -> DataFrame:
    return outputs.stats_stream_column(stats_to_topics(spark, root)).select(
        "topic", "window_end", "stream", "value")


def sink_dynamic_topic(spark: SparkSession, root: str) -> DataFrame:
    return outputs.dynamic_topic_records(stats_to_topics(spark, root))


def sink_fixed_topic(spark: SparkSession, root: str) -> DataFrame:
    return outputs.fixed_topic_records(stats_summary_line(spark, root))


# ---------------------------------------------------------------- sequences

def trailing_mean(spark: SparkSession, root: str) -> DataFrame:
    return sequences.trailing_mean(_readings(spark, root)).select(
        *MESSAGE_KEY, "device_id", "sensor", "metric", "ts", "value", "n", "mean")


def throttled_mean(spark: SparkSession, root: str) -> DataFrame:
    light = _series(_readings(spark, root), "BH1750", "illumination")
    return sequences.throttled_mean(light).select(
        "device_id", "ts", *MESSAGE_KEY, "mean", "payload")


def threshold_flag(spark: SparkSession, root: str) -> DataFrame:
    co2 = _series(_readings(spark, root), "SCD41", "co2")
    return sequences.threshold_flag(co2, CO2_THRESHOLD).select(
        *MESSAGE_KEY, "device_id", "ts", "value", "flag")


def threshold_changes(spark: SparkSession, root: str) -> DataFrame:
    flags = threshold_flag(spark, root)
    return sequences.value_changes(flags, ["device_id"], ["ts", *MESSAGE_KEY], "flag").select(
        *MESSAGE_KEY, "device_id", "ts", "value", "flag")


def _proximity_matches(readings: DataFrame) -> DataFrame:
    hit = (F.col("metric") == F.lit("proximity")) & (F.col("value") > F.lit(OCCUPANCY_MIN_PROXIMITY))
    pairs = sequences.adjacent_pairs(readings, ["device_id"], ["ts", *MESSAGE_KEY], hit,
                                     OCCUPANCY_HORIZON_MS, carry=["ts", "value"])
    return pairs.select("device_id", F.col("topic").alias("first_topic"),
                        F.col("partition").alias("first_partition"),
                        F.col("offset").alias("first_offset"),
                        F.col("ts").alias("first_ts"), F.col("next_ts").alias("second_ts"),
                        F.col("value").alias("first_value"),
                        F.col("next_value").alias("second_value"))


def consecutive_pattern(spark: SparkSession, root: str) -> DataFrame:
    return _proximity_matches(_readings(spark, root))


def occupancy_alerts(spark: SparkSession, root: str) -> DataFrame:
    return outputs.occupancy_alerts(consecutive_pattern(spark, root))


def sink_console(spark: SparkSession, root: str) -> DataFrame:
    return occupancy_alerts(spark, root).select("message")


def occupancy_per_hour(spark: SparkSession, root: str) -> DataFrame:
    from fleetlens.functions.time import hour_start
    return (consecutive_pattern(spark, root)
            .groupBy("device_id", hour_start(F.col("first_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("alerts")))


def sensor_gaps(spark: SparkSession, root: str, threshold_s: float = 300.0) -> DataFrame:
    """Outages: silences of a device's series longer than the threshold, ended or not."""
    return sequences.silences(_readings(spark, root), ["device_id", "sensor", "metric"], threshold_s)


def sink_fanout(spark: SparkSession, root: str) -> DataFrame:
    return outputs.flag_fanout(threshold_changes(spark, root))


def co2_actuator_mode(spark: SparkSession, root: str) -> DataFrame:
    return actuator.flag_mode(threshold_changes(spark, root))


# ------------------------------------------------------------------- relay

def topic_wildcard_filter(spark: SparkSession, root: str) -> DataFrame:
    return relay.topic_wildcard_filter(read_table(spark, root, "mqtt_log"))


def route_messages(spark: SparkSession, root: str) -> DataFrame:
    return relay.route_messages(read_table(spark, root, "mqtt_log"))


def relay_readings(spark: SparkSession, root: str) -> DataFrame:
    return relay.relay_readings(route_messages(spark, root))


# ---------------------------------------------------------------- actuators

def actuator_state(spark: SparkSession, root: str) -> DataFrame:
    return actuator.actuator_state(read_table(spark, root, "commands"))


def actuator_mode_changes(spark: SparkSession, root: str) -> DataFrame:
    return actuator.actuator_mode_changes(read_table(spark, root, "commands"))


# ------------------------------------------------------------------- frames

def _frames(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Distinct frames with only the given columns besides their identity.

    The identity includes ``seq``, so removing duplicates after the
    projection still keeps one row per frame, and the scan reads only the
    columns the query needs.
    """
    frames = read_table(spark, root, "frames").select(*calibration.FRAME_ID, *columns)
    return calibration.distinct_frames(frames)


def calibrate_light(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrate_light(_frames(spark, root, "light"))


def calibrate_light_proximity(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrate_light_proximity(_frames(spark, root, "light_prox"))


def calibrate_air_quality(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrate_air_quality(_frames(spark, root, "air"))


def calibration_table(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibration_table(read_table(spark, root, "calibrations"))


def calibrate_pressure(spark: SparkSession, root: str) -> DataFrame:
    return calibration.calibrate_pressure(_frames(spark, root, "prs", "tmp"),
                                          read_table(spark, root, "calibrations"))


def calibration_drift(spark: SparkSession, root: str) -> DataFrame:
    """Pressure change by each recalibration, to flag suspicious coefficients."""
    return calibration.calibration_drift(_frames(spark, root, "prs", "tmp"),
                                         read_table(spark, root, "calibrations"))


def ready_gate(spark: SparkSession, root: str) -> DataFrame:
    return calibration.ready_gate(_frames(spark, root, "polls")).select("seq", "device_id", "ts")


def frame_readings(spark: SparkSession, root: str) -> DataFrame:
    return calibration.frame_readings(read_table(spark, root, "frames"),
                                      read_table(spark, root, "calibrations"))


def frame_stats_5m(spark: SparkSession, root: str) -> DataFrame:
    return windows.sliding_stats(frame_readings(spark, root), ["sensor", "metric"])


def samples_to_readings(spark: SparkSession, root: str) -> DataFrame:
    return samples.samples_to_readings(read_table(spark, root, "samples"))
