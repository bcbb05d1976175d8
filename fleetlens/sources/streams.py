"""Live stream readers for the broker.

The broker's records map onto the ``messages`` schema: topic, timestamp,
value, partition and offset. These helpers build Kafka readers with the
subscription semantics of the consumers; they need the Spark Kafka
connector on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_reader(spark: SparkSession, servers: str, *, topics: Sequence[str] | None = None,
                 pattern: str | None = None, group_id: str | None = None,
                 starting_offsets: str = "latest", options: dict | None = None):
    """A Kafka stream reader subscribed to named topics or to a topic pattern.

    A new consumer group starts at the end of the log (``latest``); after a
    stop the query resumes from the offsets stored in its checkpoint.
    ``pattern`` picks up topics created later that match it.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("startingOffsets", starting_offsets))
    if topics is not None:
        reader = reader.option("subscribe", ",".join(topics))
    else:
        reader = reader.option("subscribePattern", pattern)
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader


def kafka_messages(kafka_df: DataFrame) -> DataFrame:
    """Kafka source rows in the ``messages`` schema."""
    return kafka_df.select("topic", "timestamp", "value", "partition", "offset")


def messages_to_kafka(records: DataFrame, payload: str = "payload") -> DataFrame:
    """Records with a ``topic`` column as Kafka sink rows (topic, value)."""
    return records.select(F.col("topic"), F.col(payload).cast("binary").alias("value"))
