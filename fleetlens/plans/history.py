"""One history of readings from all feeds, stored once each.

The broker log, the relay's text dumps and the relay's message log overlap. A reading is its
device, series, time and value, whichever feed brought it and however often. The history is
a table partitioned by event date. A batch of new input merges only the dates that it has
readings of: each of them is written anew as a recorded version, so a stop loses nothing,
and running a batch again changes nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.topics import is_reading_topic
from fleetlens.operators import ingest, relay
from fleetlens.plans.landing import read_dates, run_batches, write_dates
from fleetlens.schemas import LINES, MESSAGES, MQTT_LOG
from fleetlens.session import new_run_dir
from fleetlens.sources.replay import stream_table
from fleetlens.sources.sinks import with_event_date

READING = ["device_id", "sensor", "metric", "ts", "value"]
FEEDS = ["in_broker", "in_file", "in_relay"]
_SCHEMA = ("device_id string, sensor string, metric string, ts timestamp, value double, "
           "in_broker boolean, in_file boolean, in_relay boolean, event_date date")


def file_readings(lines: DataFrame) -> DataFrame:
    """Good lines on topics of readings, with the sensor in upper case."""
    topic = F.get(F.split("line", ",", 3), 0)
    return ingest.good_lines(ingest.classify_lines(lines.filter(is_reading_topic(topic)), upper_sensor=True))


def _sightings(readings: DataFrame, feed: str) -> DataFrame:
    """Distinct readings of one feed; negative zero is zero."""
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    flags = [F.lit(f == feed).alias(f) for f in FEEDS]
    return readings.withColumn("value", value).select(*READING, *flags)


def merged(sightings: DataFrame) -> DataFrame:
    """One row for each reading, with the feeds that hold it."""
    return sightings.groupBy(*READING).agg(*[F.bool_or(f).alias(f) for f in FEEDS])


def take_in(spark: SparkSession, sightings: DataFrame, root: str) -> None:
    """Merge sightings into the history below ``root``."""
    new = with_event_date(sightings).persist()
    dates = new.select("event_date").distinct().persist()
    stored, both = read_dates(spark, root, _SCHEMA), new
    if stored is not None:
        both = new.unionByName(stored.join(F.broadcast(dates), "event_date", "left_semi"))
    write_dates(with_event_date(merged(both)).repartition("event_date", F.col("device_id")), dates, root, time.time_ns())
    new.unpersist()
    dates.unpersist()


def readings_history_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the broker log, relay lines and relay messages into one table of distinct readings.

    A later run on the same ``out`` takes in what was added to any of the feeds.
    """
    out = out or new_run_dir(spark, "readings_history_job")
    history = f"{out}/history"
    feeds = [
        ("messages", MESSAGES, "in_broker", ingest.payload_readings),
        ("lines", LINES, "in_file", file_readings),
        ("mqtt_log", MQTT_LOG, "in_relay", lambda log: relay.relay_readings(relay.route_messages(log))),
    ]
    for name, schema, feed, readings_of in feeds:
        def handle(batch: DataFrame, _batch_id: int) -> None:
            take_in(spark, merged(_sightings(readings_of(batch), feed)), history)

        run_batches(stream_table(spark, root, name, schema), handle, f"{out}/checkpoint/{name}")
    stored = read_dates(spark, history, _SCHEMA)
    return (spark.createDataFrame([], _SCHEMA) if stored is None else stored).select(*READING, *FEEDS)
