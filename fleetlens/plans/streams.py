"""Streaming queries over stored logs, with state in the checkpoint.

Each function but ``late_data_drop`` reads the stored table as a stream until all is consumed
(``availableNow``), and returns what the sink received. Running again on the same ``out`` folder
resumes from the checkpoint and reads the files added since.

Queries with a watermark take all new files as one micro-batch. The files of a table need not
be stored in the order of their times, and one by one the earlier times would come too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import ingest
from fleetlens.operators.fleet_checks import late_drops
from fleetlens.plans.consumer_groups import consume
from fleetlens.plans.source_watermarks import close_windows
from fleetlens.schemas import LINES, MESSAGES
from fleetlens.session import new_run_dir
from fleetlens.sources import broker
from fleetlens.sources.replay import stream_table
from fleetlens.sources.tables import read_table
from fleetlens.streaming import ordered


def _sink(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    with ordered.typed_state(spark):
        query = (stream.writeStream.format("parquet")
                 .option("path", f"{out}/output")
                 .option("checkpointLocation", f"{out}/checkpoint/output")
                 .outputMode("append")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    return spark.read.schema(stream.schema).parquet(f"{out}/output")


def _readings_stream(spark: SparkSession, root: str, series: tuple[str, str] | None = None) -> DataFrame:
    """Readings of the broker log, or of one (SENSOR, metric) series, whose topics are then picked before parsing."""
    messages = stream_table(spark, root, "messages", MESSAGES, None)
    return ingest.payload_readings(broker.series_topics(messages, [series]) if series else messages)


def trailing_mean_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "trailing_mean_stream")
    return _sink(spark, ordered.trailing_mean_stream(_readings_stream(spark, root)), out)


def throttled_mean_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "throttled_mean_stream")
    light = _readings_stream(spark, root, ("BH1750", "illumination"))
    return _sink(spark, ordered.throttled_mean_stream(light), out)


def threshold_changes_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "threshold_changes_stream")
    co2 = _readings_stream(spark, root, ("SCD41", "co2"))
    return _sink(spark, ordered.flag_changes_stream(co2), out)


def consecutive_pattern_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or new_run_dir(spark, "consecutive_pattern_stream")
    return _sink(spark, ordered.adjacent_hits_stream(_readings_stream(spark, root)), out)


def _line_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    lines = stream_table(spark, root, "lines", LINES, None)
    return ingest.good_lines(ingest.classify_lines(lines))


def watermarked_stats_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """30-second sliding statistics of relay lines, each window emitted once all sources have passed it."""
    out = out or new_run_dir(spark, "watermarked_stats")
    readings = _line_readings_stream(spark, root).select("source", "line_no", "sensor", "metric", "ts", "value")
    return close_windows(readings, ["sensor", "metric"], "source", "30 seconds", "10 seconds", out)


def late_data_drop(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """What a watermark without delay ignores: per closed window, readings counted versus all readings.

    A line comes too late for the windows that ended by the latest time that its source had
    reached before it. The order of arrival is that of the line numbers, however the table is
    split into files, so the stored lines are read at once and nothing is written to ``out``.
    """
    readings = ingest.good_lines(ingest.ingest_lenient(read_table(spark, root, "lines")))
    return late_drops(readings, ["sensor", "metric"], "30 seconds", "10 seconds")


def source_topics(spark: SparkSession, root: str, out: str | None = None,
                  topics=tuple(broker.DEFAULT_TOPICS), group: str = "illumination-and-co2") -> DataFrame:
    """Records of the named topics, read as a stream by a consumer group.

    Each group on the same ``out`` reads all records once and keeps its own position.
    """
    out = out or new_run_dir(spark, "source_topics")
    return consume(stream_table(spark, root, "messages", MESSAGES),
                   lambda s: s.filter(F.col("topic").isin(list(topics))), out, group)


def source_topic_pattern(spark: SparkSession, root: str, out: str | None = None,
                         pattern: str = broker.DEFAULT_TOPIC_PATTERN, group: str = "window-stats") -> DataFrame:
    """Records of topics matching the pattern, read as a stream from the start by a consumer group."""
    out = out or new_run_dir(spark, "source_topic_pattern")
    return consume(stream_table(spark, root, "messages", MESSAGES),
                   lambda s: s.filter(broker.topic_full_match(F.col("topic"), pattern)), out, group)
