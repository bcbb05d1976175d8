"""MQTT relay traffic: topic filters, routing and readings from relayed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_decimal, utf8_text
from fleetlens.functions.topics import broker_name, dash_tokens, is_reading_topic, slash_levels


def topic_wildcard_filter(mqtt: DataFrame, prefix: str = "lab7/sensors") -> DataFrame:
    """Messages under the filter ``{prefix}/#``; the parent level itself matches."""
    topic = F.col("topic")
    under = (topic == F.lit(prefix)) | topic.startswith(F.lit(prefix + "/"))
    return mqtt.filter(under).select("msg_id", "topic", "payload", "ts")


def route_messages(mqtt: DataFrame) -> DataFrame:
    """Sensor messages go 'up' and actuator messages 'down', payload unchanged.

    Level 1 (0-based) of the '/'-split topic decides: ``sensors`` or
    ``actuators``, with at least three levels (filters ``+/sensors/+/#`` and
    ``+/actuators/+/#``). ``broker_topic`` replaces every '/' with '-'.
    """
    levels = slash_levels(F.col("topic"))
    deep = F.size(levels) >= 3
    direction = (F.when(deep & (F.get(levels, 1) == F.lit("sensors")), F.lit("up"))
                 .when(deep & (F.get(levels, 1) == F.lit("actuators")), F.lit("down")))
    return (mqtt.select("msg_id", direction.alias("direction"), "topic",
                        broker_name(F.col("topic")).alias("broker_topic"), "payload", "ts")
            .filter(F.col("direction").isNotNull()))


def relay_readings(routed: DataFrame) -> DataFrame:
    """Readings from upward messages, through their broker topic names."""
    tokens = dash_tokens(F.col("broker_topic"))
    value = parse_decimal(utf8_text(F.col("payload")))
    return (routed.filter(F.col("direction") == F.lit("up"))
            .select("msg_id", "broker_topic", tokens.alias("_tok"), "ts", value.alias("value"))
            .filter(is_reading_topic(F.col("broker_topic")) & F.col("value").isNotNull())
            .select("msg_id", F.get("_tok", 0).alias("namespace"),
                    F.get("_tok", 2).alias("device_id"),
                    F.upper(F.get("_tok", 3)).alias("sensor"),
                    F.get("_tok", 4).alias("metric"), "ts", "value"))
