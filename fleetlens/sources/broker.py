"""Select and reshape records of a stored broker log (``messages`` schema)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.time import epoch_ms
from fleetlens.functions.topics import dash_token
from fleetlens.schemas import MESSAGE_KEY
from fleetlens.sources.tables import distinct_records

# Default subscriptions of the illumination and CO2 consumer, in each spelling that devices use.
DEFAULT_TOPICS = ["lab7-sensors-d0000000-BH1750-illumination",
                  "lab7-sensors-d0000000-Bh1750-illumination",
                  "lab7-sensors-d0000000-bh1750-illumination",
                  "lab7-sensors-d0000000-SCD41-co2",
                  "lab7-sensors-d0000000-Scd41-co2",
                  "lab7-sensors-d0000000-scd41-co2"]

# Default subscription pattern: lab7 series and flag topics, not analytics outputs.
DEFAULT_TOPIC_PATTERN = "lab7-sensors-[^-]+-(?!analytics-).*"


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per broker record ``(topic, partition, offset)``; nulls kept.

    Rows sharing a record key are copies, so whole-row duplicates are removed
    (a hash aggregate; see ``distinct_records``).
    """
    return distinct_records(messages)


def topic_full_match(topic: Column, pattern: str) -> Column:
    """True when the regular expression matches the whole topic name."""
    return topic.rlike(f"^(?:{pattern})\\z")


def select_topics(messages: DataFrame, topics: Sequence[str] = tuple(DEFAULT_TOPICS)) -> DataFrame:
    """Records of exactly the listed topics.

    The ``IN`` filter reaches the Parquet scan, so row groups of other topics
    can be skipped before de-duplication.
    """
    return dedup_messages(messages.filter(F.col("topic").isin(list(topics))))


def select_topic_pattern(messages: DataFrame, pattern: str = DEFAULT_TOPIC_PATTERN) -> DataFrame:
    """Records whose topic fully matches ``pattern`` (case-sensitive)."""
    return dedup_messages(messages.filter(topic_full_match(F.col("topic"), pattern)))


def series_topics(messages: DataFrame, series: Sequence[tuple[str, str]]) -> DataFrame:
    """Records on the topics of the given (SENSOR, metric) series, any device; copies stay."""
    topic = F.col("topic")
    wanted = F.lit(False)
    for sensor, metric in series:
        wanted = wanted | ((F.upper(dash_token(topic, 3)) == F.lit(sensor))
                           & (dash_token(topic, 4) == F.lit(metric)))
    return messages.filter(wanted)


def envelope_lines(messages: DataFrame) -> DataFrame:
    """``topic,epoch_ms,value`` per distinct record with a value.

    The value is decoded as UTF-8 with each invalid sequence replaced by
    U+FFFD; nothing is trimmed or validated.
    """
    distinct = dedup_messages(messages.filter(F.col("value").isNotNull()))
    text = F.make_valid_utf8(F.col("value").cast("string"))
    line = F.concat(F.col("topic"), F.lit(","), epoch_ms(F.col("timestamp")).cast("string"),
                    F.lit(","), text)
    return distinct.select(*MESSAGE_KEY, line.alias("line"))
