"""Shape results into broker records: derived topics and text payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import fixed2
from fleetlens.functions.time import epoch_ms
from fleetlens.functions.topics import dash_tokens

STATS = ["avg", "min", "max"]

# Text of an occupancy alert: prefix, device id, middle, epoch milliseconds.
ALERT_PREFIX = "ALERT: student "
ALERT_MIDDLE = " detected occupancy at "

# Default topic of the thirty-second summary lines.
SUMMARY_TOPIC = "lab7-sensors-fleet-analytics-output"


def stats_to_topics(stats: DataFrame, namespace: str = "lab7", publisher: str = "fleet") -> DataFrame:
    """Three messages per window row (avg, min, max) with derived analytics topics.

    Topic: ``{ns}-sensors-{pub}-analytics-{pub}_{SENSOR}_{stat}-{metric}_new``;
    value: the statistic with exactly two decimals.
    """
    stacked = stats.select("sensor", "metric", "window_end",
                           F.explode(F.array(*[
                               F.struct(F.lit(s).alias("stat"), F.col(s).alias("v"))
                               for s in STATS])).alias("_s"))
    topic = F.concat(F.lit(f"{namespace}-sensors-{publisher}-analytics-{publisher}_"),
                     F.col("sensor"), F.lit("_"), F.col("_s.stat"), F.lit("-"),
                     F.col("metric"), F.lit("_new"))
    return stacked.select(topic.alias("topic"), "window_end", F.col("_s.stat").alias("stat"),
                          "sensor", "metric", fixed2(F.col("_s.v")).alias("value"))


def stats_split(messages: DataFrame) -> dict[str, DataFrame]:
    """The analytics messages of each statistic, chosen by the topic marker."""
    return {s: messages.filter(F.col("topic").contains(f"_{s}-")) for s in STATS}


def stats_stream_column(messages: DataFrame) -> DataFrame:
    """Adds ``stream``: the statistic named by the marker in the topic."""
    stream = F.lit(None).cast("string")
    for s in reversed(STATS):
        stream = F.when(F.col("topic").contains(f"_{s}-"), F.lit(s)).otherwise(stream)
    return messages.withColumn("stream", stream)


def stats_summary_line(stats: DataFrame) -> DataFrame:
    """``SENSOR-metric,end_ms,avg,min,max`` with two decimals per number."""
    line = F.concat_ws(",", F.concat(F.col("sensor"), F.lit("-"), F.col("metric")),
                       epoch_ms(F.col("window_end")).cast("string"),
                       fixed2(F.col("avg")), fixed2(F.col("min")), fixed2(F.col("max")))
    return stats.select("sensor", "metric", "window_end", line.alias("line"))


def fixed_topic_records(lines: DataFrame, topic: str = SUMMARY_TOPIC) -> DataFrame:
    """Summary lines as records for one fixed topic, payload as UTF-8 bytes."""
    return lines.select(F.lit(topic).alias("topic"), "sensor", "metric", "window_end",
                        F.encode(F.col("line"), "UTF-8").alias("payload"))


def dynamic_topic_records(messages: DataFrame) -> DataFrame:
    """Analytics messages as records: topic per row, payload the value alone."""
    return messages.select("topic", "window_end",
                           F.encode(F.col("value"), "UTF-8").alias("payload"))


def alert_message() -> Column:
    """Text of the alert of a proximity match, naming device and first time."""
    return F.concat(F.lit(ALERT_PREFIX), F.col("device_id"), F.lit(ALERT_MIDDLE),
                    epoch_ms(F.col("first_ts")).cast("string"))


def occupancy_alerts(matches: DataFrame) -> DataFrame:
    """One alert message per proximity match."""
    return matches.select("device_id", "first_topic", "first_partition", "first_offset",
                          alert_message().alias("message"))


def flag_fanout(changes: DataFrame) -> DataFrame:
    """Each flag change to the device's report topic and its actuator topic.

    Namespace and device are tokens 0 and 2 of the reading's topic.
    """
    tokens = dash_tokens(F.col("topic"))
    ns, device = F.get(tokens, 0), F.get(tokens, 2)
    targets = F.array(
        F.concat(ns, F.lit("-sensors-"), device, F.lit("-co2_threshold-crossed")),
        F.concat(ns, F.lit("-actuators-"), device, F.lit("-co2_threshold-crossed")))
    return changes.select(
        F.explode(targets).alias("topic"),
        F.col("topic").alias("source_topic"), F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), "ts",
        F.encode(F.col("flag"), "UTF-8").alias("payload"))


def average_topic_records(emitted: DataFrame) -> DataFrame:
    """Throttled means as records on the device's average-illumination topic."""
    ns = F.get(dash_tokens(F.col("topic")), 0)
    topic = F.concat(ns, F.lit("-sensors-"), F.col("device_id"),
                     F.lit("-BH1750_avg-illumination"))
    return emitted.select(topic.alias("topic"), "device_id", "ts",
                          F.encode(F.col("payload"), "UTF-8").alias("payload"),
                          F.col("topic").alias("source_topic"),
                          F.col("partition").alias("source_partition"),
                          F.col("offset").alias("source_offset"))
