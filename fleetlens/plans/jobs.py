"""Whole jobs: read, land, compute and publish, resumable after a stop.

Every job takes ``(spark, root)`` plus an optional ``out`` folder; without
one it works in a fresh folder below the cluster's checkpoint root. Inputs
are the stored tables, read as file streams (``sources.replay``): a later run on
the same ``out`` reads what was added since. They are landed exactly once
(``plans.landing``). Jobs that compute results from them go on from where the
run before stopped: of each device they look only at readings from the earliest
new one on, and at the result before it; window jobs look only at windows with
new readings, through per-bucket partials. What they deliver is a log of marked
records (``plans.ledger``), in which a late reading shows as a correction or a
withdrawal, never as an unmarked repeat.

Each job returns the published rows, read back from its output table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.topics import dash_token
from fleetlens.operators import actuator, calibration, fleet_checks, ingest, outputs, relay, samples
from fleetlens.operators import sequences, windows
from fleetlens.plans import queries
from fleetlens.plans.consumer_groups import committed_before, offsets_of, uncommitted
from fleetlens.plans.landing import (append, append_new, latest_version, new_rows, read_if_exists,
                                     read_versions, recorded, run_batches, write_version)
from fleetlens.plans.ledger import FIRST, deliver, differences, in_force
from fleetlens.schemas import COMMANDS, FRAMES, LINES, MESSAGE_KEY, MESSAGES, MQTT_LOG, READINGS, SAMPLES
from fleetlens.session import new_run_dir
from fleetlens.sources import broker
from fleetlens.sources.replay import stream_table
from fleetlens.sources.sinks import log_lines, publish_by_topic, with_event_date, write_table
from fleetlens.sources.tables import read_table


SERIES = ["sensor", "metric"]
SOURCE_KEY = [f"source_{c}" for c in MESSAGE_KEY]
# Per micro-batch and device, the earliest new reading.
NEWS = "device_id string, since timestamp"
# Folder of the occupancy alerts beside those of the broker's topics.
ALERT_TOPIC = "occupancy-alerts"


def _folder(spark: SparkSession, job: str, out: str | None) -> str:
    return out or new_run_dir(spark, job)


def _fresh(out: str) -> str:
    """A new folder for this invocation's published outputs.

    Landing tables and checkpoints below ``out`` are shared by all runs and
    only appended to; published outputs of earlier runs are left untouched.
    """
    return f"{out}/runs/{uuid.uuid4().hex}"


def _land_messages(spark: SparkSession, stream: DataFrame, out: str,
                   news_of=None) -> tuple[DataFrame, DataFrame]:
    """Land readings and quarantined records of a message stream.

    With ``news_of``, each micro-batch also records ``news_of(new readings)``
    under ``news``, before landing the readings, so that a re-executed batch
    neither loses nor double counts it.
    """
    readings_path, quarantine_path = f"{out}/readings", f"{out}/quarantine"
    keys = [*MESSAGE_KEY, "event_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_messages(broker.dedup_messages(batch)).persist()
        good, bad = ingest.split_readings(classified)
        fresh = new_rows(spark, with_event_date(good), readings_path, keys, ["event_date"]).persist()
        if news_of is not None:
            write_version(news_of(fresh), f"{out}/news", batch_id)
        append(fresh, readings_path, ["event_date"])
        append_new(spark, with_event_date(bad, "timestamp"), quarantine_path, keys,
                   ["event_date"])
        fresh.unpersist()
        classified.unpersist()

    run_batches(stream, handle, f"{out}/checkpoint/land")
    readings = read_if_exists(spark, readings_path)
    if readings is None:
        readings = spark.createDataFrame([], READINGS)
    return readings.select(*ingest.READING_COLUMNS), read_if_exists(spark, quarantine_path)


def _earliest(readings: DataFrame) -> DataFrame:
    """Per device the time of its earliest reading here."""
    return readings.groupBy("device_id").agg(F.min("ts").alias("since"))


def _follow_devices(spark: SparkSession, out: str, schema: str, keys: list[str], results, reach_s: int = 0) -> DataFrame:
    """Deliver what new readings of devices change, and return all records in force.

    ``results(since, before)`` gives the records with ``ts`` from ``reach_s`` before each device's
    ``since`` on, which is its earliest new reading; ``before`` holds the records in force earlier.
    """
    log = f"{out}/published/topics"
    news, done = recorded(spark, f"{out}/news"), recorded(spark, log)
    if news and max(news) > max(done, default=-1):
        since = _earliest(read_versions(spark, f"{out}/news", NEWS, max(done, default=None))
                          .withColumnRenamed("since", "ts"))
        known = in_force(spark, log, schema, keys).join(since, "device_id")
        is_later = F.col("ts") >= F.col("since") - F.make_dt_interval(secs=F.lit(reach_s))
        changes = differences(results(since, known.filter(~is_later)), known.filter(is_later).drop("since"), keys)
        deliver(changes, log, max(news))
    return in_force(spark, log, schema, keys)


def _follow_windows(spark: SparkSession, out: str, schema: str, keys: list[str], size: str, slide: str,
                    records_of) -> DataFrame:
    """Deliver what new readings change in pooled windows, and return all records in force.

    The window state is the table of bucket partials that each micro-batch extends. Only windows
    that hold new readings are merged from it again.
    """
    log = f"{out}/published/topics"
    news, done = recorded(spark, f"{out}/news"), recorded(spark, log)
    if news and max(news) > max(done, default=-1):
        fresh = windows.windows_from_partials(
            read_versions(spark, f"{out}/news", after=max(done, default=None)), SERIES, size, slide)
        touched = fresh.select(*SERIES, "window_end")
        first = touched.agg(F.unix_micros(F.min("window_end"))).first()[0]
        near = read_versions(spark, f"{out}/news").filter(
            F.col("_bucket") >= F.lit((first or 0) - windows.duration_us(size)))
        stats = (windows.windows_from_partials(near, SERIES, size, slide)
                 .join(touched, [*SERIES, "window_end"], "left_semi"))
        known = in_force(spark, log, schema, keys).join(touched, [*SERIES, "window_end"], "left_semi")
        deliver(differences(records_of(stats), known, keys), log, max(news))
    return in_force(spark, log, schema, keys)


# ------------------------------------------------------------ broker jobs

def readings_ingest_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the broker log as a readings table and a quarantine with reasons."""
    out = _folder(spark, "readings_ingest_job", out)
    readings, _ = _land_messages(spark, stream_table(spark, root, "messages", MESSAGES), out)
    return readings


def window_stats_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pattern subscription, readings, pooled 5-minute statistics, per-topic publishing.

    A window is delivered with the readings known when the job ran; those that come later
    make a marked correction.
    """
    out = _folder(spark, "window_stats_job", out)
    stream = stream_table(spark, root, "messages", MESSAGES)
    matched = stream.filter(broker.topic_full_match(F.col("topic"), broker.DEFAULT_TOPIC_PATTERN))
    _land_messages(spark, matched, out, lambda fresh: windows.bucket_partials(fresh, SERIES))

    def records(stats: DataFrame) -> DataFrame:
        rows = outputs.stats_to_topics(stats)
        return rows.withColumn("payload", F.encode(F.col("value"), "UTF-8"))

    schema = ("topic string, window_end timestamp, stat string, sensor string, metric string, "
              "value string, payload binary")
    return _follow_windows(spark, out, schema, ["topic", "window_end"], "5 minutes", "30 seconds",
                           records).drop("payload")


def window_corrections_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Five-minute statistics as known when each window closed, and corrections by late readings.

    A reading is late for a window if its topic's partition had already sent one from after the
    window's end. New input may change what counts as late, so each run with new input writes
    the whole table as a new version, which replaces the one before once it is finished.
    """
    out = _folder(spark, "window_corrections_job", out)
    readings, _ = _land_messages(spark, stream_table(spark, root, "messages", MESSAGES), out,
                                 lambda fresh: fresh.groupBy().agg(F.count("*").alias("n")))
    news, done = recorded(spark, f"{out}/news"), recorded(spark, f"{out}/stats")
    if not done or max(news, default=-1) > max(done):
        reached = sequences.running_max(readings, ["topic", "partition"], F.col("offset"), F.col("ts"),
                                        fleet_checks.OFFSETS, "_reached")
        stats = windows.stats_with_corrections(reached, "_reached", SERIES)
        write_version(stats, f"{out}/stats", max(news, default=0))
    return latest_version(spark, f"{out}/stats")


def occupancy_alert_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pattern subscription, readings, adjacent proximity hits, alert messages.

    A reading that comes late may lie between two hits, which withdraws their alert.
    """
    out = _folder(spark, "occupancy_alert_job", out)
    stream = stream_table(spark, root, "messages", MESSAGES)
    matched = stream.filter(broker.topic_full_match(F.col("topic"), broker.DEFAULT_TOPIC_PATTERN))
    readings, _ = _land_messages(spark, matched, out, _earliest)
    horizon = queries.OCCUPANCY_HORIZON_MS // 1000
    keys = ["first_topic", "first_partition", "first_offset"]

    def alerts(since: DataFrame, _before: DataFrame) -> DataFrame:
        near = readings.join(since, "device_id").filter(
            F.col("ts") >= F.col("since") - F.make_dt_interval(secs=F.lit(horizon))).drop("since")
        return queries._proximity_matches(near).select(
            F.lit(ALERT_TOPIC).alias("topic"), "device_id", *keys, F.col("first_ts").alias("ts"),
            outputs.alert_message().alias("message"))

    schema = ("topic string, device_id string, first_topic string, first_partition int, "
              "first_offset long, ts timestamp, message string")
    told = recorded(spark, f"{out}/published/topics")
    result = _follow_devices(spark, out, schema, keys, alerts, horizon)
    new = read_versions(spark, f"{out}/published/topics", f"{schema}, kind string", max(told, default=None))
    if new is not None:
        log_lines(new.filter(F.col("kind") == FIRST))
    return result.select("device_id", *keys, "message")


ILLUMINATION_AND_CO2 = [("BH1750", "illumination"), ("SCD41", "co2")]


def rolling_illumination_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Illumination and CO2 consumer: throttled trailing mean per device.

    One subscription covers the illumination and CO2 topics; the CO2
    readings are landed for the threshold branch of the same consumer. A device's
    throttle goes on from its last emission before the earliest new reading.
    """
    out = _folder(spark, "rolling_illumination_job", out)
    stream = broker.series_topics(stream_table(spark, root, "messages", MESSAGES), ILLUMINATION_AND_CO2)
    light = lambda rows: queries._series(rows, "BH1750", "illumination")
    readings, _ = _land_messages(spark, stream, out, lambda fresh: _earliest(light(fresh)))

    def means(since: DataFrame, before: DataFrame) -> DataFrame:
        last = before.groupBy("device_id").agg(F.max("ts").alias("_last"))
        start = F.col("_last") - F.make_dt_interval(mins=F.lit(5))
        rows = (light(readings).join(since.join(last, "device_id", "left"), "device_id")
                .filter(F.col("_last").isNull() | (F.col("ts") >= start))
                .withColumn("_context", F.coalesce(F.col("ts") < F.col("_last"), F.lit(False)))
                .drop("since", "_last"))
        return outputs.average_topic_records(sequences.throttled_mean(rows, context="_context"))

    schema = ("topic string, device_id string, ts timestamp, payload binary, source_topic string, "
              "source_partition int, source_offset long")
    return _follow_devices(spark, out, schema, SOURCE_KEY, means).select(
        "topic", "device_id", "ts", "payload", *SOURCE_KEY)


def _deliver_flags(spark: SparkSession, root: str, out: str, to_actuators_only: bool = False) -> DataFrame:
    """Land CO2 readings and deliver changes of their flags; returns the records in force.

    A device's last change before its earliest new reading tells the flag that held there.
    """
    stream = broker.series_topics(stream_table(spark, root, "messages", MESSAGES), [("SCD41", "co2")])
    co2 = lambda rows: queries._series(rows, "SCD41", "co2")
    readings, _ = _land_messages(spark, stream, out, lambda fresh: _earliest(co2(fresh)))
    order = ["ts", *MESSAGE_KEY]

    def changes(since: DataFrame, before: DataFrame) -> DataFrame:
        source = [F.col(f"source_{c}").alias(c) for c in MESSAGE_KEY]
        state = F.struct("ts", *source, F.decode("payload", "UTF-8").alias("flag"))
        held = before.groupBy("device_id").agg(F.max(state).alias("_held")).select("device_id", "_held.*")
        rows = co2(readings).join(since, "device_id").filter(F.col("ts") >= F.col("since"))
        flags = sequences.threshold_flag(rows, queries.CO2_THRESHOLD).select("device_id", *order, "flag")
        found = sequences.value_changes(flags.unionByName(held), ["device_id"], order, "flag")
        records = outputs.flag_fanout(found.join(since, "device_id").filter(F.col("ts") >= F.col("since")))
        if to_actuators_only:
            records = records.filter(F.col("topic").contains("-actuators-"))
        return records.withColumn("device_id", dash_token(F.col("source_topic"), 2))

    schema = ("topic string, source_topic string, source_partition int, source_offset long, "
              "ts timestamp, payload binary, device_id string")
    # Both records of a change are rows of one write, so they count together.
    return _follow_devices(spark, out, schema, ["topic", *SOURCE_KEY], changes)


def co2_threshold_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """CO2 flags, their changes per device, fanned out to report and actuator topics."""
    out = _folder(spark, "co2_threshold_job", out)
    return _deliver_flags(spark, root, out).drop("device_id")


def message_dedup(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The distinct broker log, written as a table partitioned by topic."""
    out = _folder(spark, "message_dedup", out)
    distinct = broker.dedup_messages(read_table(spark, root, "messages"))
    run = _fresh(out)
    publish_by_topic(distinct, f"{run}/messages")
    return spark.read.parquet(f"{run}/messages").select(*MESSAGES.fieldNames())


# ------------------------------------------------------------- line jobs

def short_window_stats_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Relay lines to 30-second summary lines on one output topic.

    Rejected lines go to a reject table with their error. Lines that come after their window
    was delivered make a marked correction.
    """
    out = _folder(spark, "short_window_stats_job", out)
    stream = stream_table(spark, root, "lines", LINES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = ingest.classify_lines(batch.distinct()).persist()
        fresh = new_rows(spark, ingest.good_lines(classified), f"{out}/readings",
                         ["source", "line_no"]).persist()
        write_version(windows.bucket_partials(fresh, SERIES, "10 seconds"), f"{out}/news", batch_id)
        append(fresh, f"{out}/readings")
        append_new(spark, ingest.rejected_lines(classified), f"{out}/rejects",
                   ["source", "line_no"])
        fresh.unpersist()
        classified.unpersist()

    run_batches(stream, handle, f"{out}/checkpoint/land")
    schema = "topic string, sensor string, metric string, window_end timestamp, payload binary"
    return _follow_windows(spark, out, schema, [*SERIES, "window_end"], "30 seconds", "10 seconds",
                           lambda stats: outputs.fixed_topic_records(outputs.stats_summary_line(stats)))


# ------------------------------------------------------------- relay jobs

def mqtt_relay_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Forward sensor messages up to broker topics and actuator messages down."""
    out = _folder(spark, "mqtt_relay_job", out)
    forwarded = f"{out}/forwarded"

    # The file sink records which files belong to finished batches, so its one write is both
    # delivery and proof of it: a batch that is stopped and run again is delivered once.
    routed = relay.route_messages(stream_table(spark, root, "mqtt_log", MQTT_LOG)).withColumn(
        "destination", F.when(F.col("direction") == "up", F.col("broker_topic")).otherwise(F.col("topic")))
    (routed.hint("rebalance", F.col("destination")).writeStream.format("parquet").partitionBy("direction", "destination")
     .option("path", forwarded).option("checkpointLocation", f"{out}/checkpoint/forward")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(forwarded).select(
        "msg_id", "direction", "topic", "broker_topic", "payload", "ts")


def co2_actuator_mode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each device's mode implied by its CO2 flag changes, sent to its actuator topic.

    The table of modes is merged device by device: those with new readings take the mode of
    their last change in force, also where a late reading made an earlier one void.
    """
    out = _folder(spark, "co2_actuator_mode", out)
    sent = _deliver_flags(spark, root, out, to_actuators_only=True)
    news, done = recorded(spark, f"{out}/news"), recorded(spark, f"{out}/modes")
    if news and max(news) > max(done, default=-1):
        touched = read_versions(spark, f"{out}/news", NEWS, max(done, default=None)).select("device_id").distinct()
        changes = sent.join(touched, "device_id", "left_semi").select(
            "device_id", "ts", F.decode("payload", "UTF-8").alias("flag"),
            *[F.col(f"source_{c}").alias(c) for c in MESSAGE_KEY])
        modes, before = actuator.flag_mode(changes), latest_version(spark, f"{out}/modes")
        if before is not None:
            modes = modes.unionByName(before.join(touched, "device_id", "left_anti"))
        write_version(modes, f"{out}/modes", max(news))
    return latest_version(spark, f"{out}/modes").select("device_id", "ts", "flag", "mode")


def actuator_command_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per-device commanded mode, merged batch by batch into a state table.

    Each micro-batch merges its commands with the previous state version and
    writes a new version folder, then records it under its batch id; a
    re-executed batch records an equal version again, and a restart continues
    from the latest recorded one. No version is ever rewritten.
    """
    out = _folder(spark, "actuator_command_job", out)
    stream = stream_table(spark, root, "commands", COMMANDS)
    state_root = f"{out}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, state_root)
        incoming = batch.select("device_id", "ts", "seq", "payload")
        if current is not None:
            incoming = incoming.unionByName(current.select("device_id", "ts", "seq", "payload"))
        write_version(actuator.actuator_state(incoming), state_root, batch_id)

    run_batches(stream, handle, f"{out}/checkpoint/state")
    state = latest_version(spark, state_root)
    return state.select("device_id", "ts", "seq", "payload", "mode")


# ------------------------------------------------------------ frame jobs

def frame_calibration_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Calibrated readings of ready frames, with quarantines, by event date."""
    out = _fresh(_folder(spark, "frame_calibration_job", out))
    calibration.distinct_frames(read_table(spark, root, "frames")).write.parquet(f"{out}/frames")
    frames = spark.read.parquet(f"{out}/frames")
    cals = read_table(spark, root, "calibrations")
    ready = calibration.ready_flag(F.col("polls"))
    frames.filter(~ready).write.parquet(f"{out}/quarantine/not_ready")
    gated = frames.filter(ready)
    (gated.filter(F.col("air").isNotNull() & (F.length("air") != 9))
     .write.parquet(f"{out}/quarantine/air_length"))
    readings = calibration.wide_to_readings(calibration.frame_measurements(gated, cals))
    with_event_date(readings).write.partitionBy("event_date").parquet(
        f"{out}/readings")
    return spark.read.parquet(f"{out}/readings").select(
        "seq", "device_id", "ts", "sensor", "metric", "value")


def _publish_cycles(spark: SparkSession, stream: DataFrame, to_messages, out: str) -> DataFrame:
    """Deliver the messages of new cycles, each batch as one recorded write.

    The numbers of delivered cycles are kept as bitmaps, so a batch is never compared with all
    messages that were published.
    """
    published, cycles = f"{out}/topics", f"{out}/cycles"
    columns = stream.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        numbered = batch.withColumns({"topic": F.lit("cycles"), "partition": F.lit(0), "offset": F.col("seq")})
        new = uncommitted(numbered, committed_before(spark, cycles, batch_id)).persist()
        deliver(to_messages(new.select(*columns)), published, batch_id)
        write_version(offsets_of(new), cycles, batch_id)
        new.unpersist()

    run_batches(stream, handle, f"{out}/checkpoint/publish")
    schema = "seq long, topic string, device_id string, ts timestamp, payload string"
    messages = read_versions(spark, published, schema)
    return spark.createDataFrame([], schema) if messages is None else messages.drop("version")


def sample_publish_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish ready sampling cycles as eight per-series messages."""
    out = _folder(spark, "sample_publish_job", out)
    stream = stream_table(spark, root, "samples", SAMPLES)
    return _publish_cycles(spark, stream, samples.samples_to_readings, out)


def frame_publish_job(spark: SparkSession, root: str, out: str | None = None,
                      namespace: str = "lab7") -> DataFrame:
    """Calibrate logged frames, gate on readiness, publish per-series messages."""
    out = _folder(spark, "frame_publish_job", out)
    stream = stream_table(spark, root, "frames", FRAMES)
    cals = read_table(spark, root, "calibrations")

    def to_messages(batch: DataFrame) -> DataFrame:
        gated = calibration.ready_gate(calibration.distinct_frames(batch))
        return samples.measurement_messages(calibration.frame_measurements(gated, cals), namespace)

    return _publish_cycles(spark, stream, to_messages, out)


# ------------------------------------------------------------ sink steps

def stats_split(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The avg, min and max analytics messages, each written to its own sink."""
    out = _fresh(_folder(spark, "stats_split", out))
    rows = queries.stats_to_topics(spark, root)
    write_table(rows, f"{out}/all", mode="errorifexists")
    written = spark.read.parquet(f"{out}/all")
    for stat, part in outputs.stats_split(written).items():
        write_table(part.select("topic", "window_end", "value"), f"{out}/{stat}", mode="errorifexists")
    return outputs.stats_stream_column(written).select("topic", "window_end", "stream", "value")


def _publish_whole(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Write records to one folder per topic, all or nothing, and read back what counts."""
    deliver(records, f"{out}/topics", time.time_ns())
    return latest_version(spark, f"{out}/topics", records.schema).select(*records.columns)


def sink_dynamic_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Analytics payloads written to one folder per topic, in one pass."""
    out = _folder(spark, "sink_dynamic_topic", out)
    return _publish_whole(spark, outputs.dynamic_topic_records(queries.stats_to_topics(spark, root)), out)


def sink_fixed_topic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summary lines written to the one fixed output topic folder."""
    return _publish_whole(spark, queries.sink_fixed_topic(spark, root), _folder(spark, "sink_fixed_topic", out))


def sink_fanout(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both records of every CO2 flag change, written in the same commit."""
    return _publish_whole(spark, queries.sink_fanout(spark, root), _folder(spark, "sink_fanout", out))


def sink_console(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy alert lines, printed on the executors."""
    out = new_run_dir(spark, "sink_console")
    write_table(queries.sink_console(spark, root), f"{out}/lines", mode="errorifexists")
    lines = spark.read.parquet(f"{out}/lines")
    log_lines(lines)
    return lines


def ingest_lenient(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parsed relay lines, good readings and rejects written to separate outputs."""
    out = _fresh(_folder(spark, "ingest_lenient", out))
    classified = queries.ingest_lenient(spark, root)
    write_table(classified, f"{out}/classified", mode="errorifexists")
    parsed = spark.read.parquet(f"{out}/classified")
    write_table(ingest.good_lines(parsed), f"{out}/readings", mode="errorifexists")
    write_table(ingest.rejected_lines(parsed), f"{out}/rejects", mode="errorifexists")
    return parsed


def calibrate_air_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Air frames converted; frames of the wrong length also go to a reject output."""
    out = _fresh(_folder(spark, "calibrate_air_quality", out))
    converted = queries.calibrate_air_quality(spark, root)
    write_table(converted, f"{out}/converted", mode="errorifexists")
    result = spark.read.parquet(f"{out}/converted")
    write_table(result.filter(~F.col("valid")).select("seq", "device_id", "ts"),
                f"{out}/rejects", mode="errorifexists")
    return result
