"""Sinks: tables, per-topic folders, Kafka and the console.

Offline, a broker topic is a folder: ``publish_by_topic`` writes one folder
per distinct topic in one pass (``partitionBy``), which is the stored
counterpart of a Kafka sink fed a ``topic`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "append") -> None:
    """Write ``df`` as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_event_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Adds ``event_date``, the UTC date of ``ts``, for date-partitioned tables."""
    days = F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int")
    return df.withColumn("event_date", F.date_from_unix_date(days))


def publish_by_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """One folder per distinct ``topic``, all written in one pass.

    Records are brought together by topic first, and busy topics split again, so that a
    topic gets few files however many tasks made its records.
    """
    records.hint("rebalance", F.col("topic")).write.mode(mode).partitionBy("topic").parquet(path)


def publish_kafka(records: DataFrame, servers: str, payload: str = "payload",
                  topic: str | None = None) -> None:
    """Batch-publish records to Kafka, topic per row or one fixed topic."""
    frame = records.select(F.col(payload).cast("binary").alias("value"),
                           *([] if topic else [F.col("topic")]))
    writer = frame.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic:
        writer = writer.option("topic", topic)
    writer.save()


def _print_partition(rows) -> None:
    for row in rows:
        print(row[0], flush=True)


def log_lines(lines: DataFrame, column: str = "message") -> None:
    """Print every line on the executors, into their stdout logs.

    Each task prints its own partition; nothing is collected to the driver.
    """
    lines.select(column).foreachPartition(_print_partition)


def console_stream(lines: DataFrame, checkpoint: str, column: str = "message"):
    """Start a streaming query that prints each new line on the executors."""
    return (lines.select(column).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, _epoch: log_lines(batch, column))
            .start())


def kafka_stream(records: DataFrame, servers: str, checkpoint: str, payload: str = "payload",
                 topic: str | None = None):
    """Start a streaming Kafka sink: topic per row, or one fixed topic.

    The checkpoint records the progress of the source, so a restarted query
    resumes where it stopped; Kafka delivery is at least once.
    """
    frame = records.select(F.col(payload).cast("binary").alias("value"),
                           *([] if topic else [F.col("topic")]))
    writer = (frame.writeStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("checkpointLocation", checkpoint))
    if topic:
        writer = writer.option("topic", topic)
    return writer.start()
