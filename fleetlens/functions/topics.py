"""Topic names of the broker and of the MQTT relay."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensor tokens that identify a reading topic (compared upper-cased).
SENSORS = ["BH1750", "RPR0521RS", "DPS310", "SCD41"]

# The start of a reading topic. One match is much faster than comparing tokens one by one.
_READING_TOPIC = f"^[^-]*-sensors-[^-]*-(?iu:{'|'.join(SENSORS)})-"


def dash_tokens(topic: Column) -> Column:
    """Broker topic split on '-', empty tokens kept."""
    return F.split(topic, "-", -1)


def slash_levels(topic: Column) -> Column:
    """MQTT topic split on '/', empty levels kept."""
    return F.split(topic, "/", -1)


def dash_token(topic: Column, index: int) -> Column:
    """Token ``index`` (0-based) of a '-'-separated topic, without building an array.

    Only meaningful when the topic has more than ``index`` '-'-separated
    tokens; callers check that first.
    """
    return F.substring_index(F.substring_index(topic, "-", index + 1), "-", -1)


def is_reading_topic(topic: Column) -> Column:
    """At least five '-' tokens, token 1 'sensors', token 3 a known sensor."""
    return topic.rlike(_READING_TOPIC)


def broker_name(mqtt_topic: Column) -> Column:
    """Broker topic derived from an MQTT topic: every '/' becomes '-'."""
    return F.translate(mqtt_topic, "/", "-")
