"""Turn broker records and relay text lines into typed readings.

Readings carry ``device_id, sensor, metric, ts, value`` plus the identity of
the record they came from, which later serves as the stable tie-breaker after
event time. Parsing is pure column expressions; invalid input is either
dropped, reported in an ``error`` column, or fails the job, depending on the
operator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_decimal, parse_epoch_ms, utf8_text
from fleetlens.functions.time import from_epoch_ms
from fleetlens.functions.topics import dash_token, dash_tokens, is_reading_topic
from fleetlens.schemas import MESSAGE_KEY
from fleetlens.sources.tables import brought_together, distinct_records

READING_COLUMNS = ["topic", "partition", "offset", "namespace", "device_id", "sensor",
                   "metric", "ts", "value"]

# Order in which a relay line's checks run; the first failing one is reported.
LINE_ERRORS = ["fields", "time", "value", "topic"]


def _payload_columns(messages: DataFrame) -> DataFrame:
    return messages.select(
        *MESSAGE_KEY,
        F.col("timestamp").alias("ts"),
        F.col("value").alias("_raw"),
        parse_decimal(utf8_text(F.col("value"))).alias("_num"),
    )


def _reading_columns(df: DataFrame) -> DataFrame:
    topic = F.col("topic")
    return df.select(
        *MESSAGE_KEY,
        dash_token(topic, 0).alias("namespace"),
        dash_token(topic, 2).alias("device_id"),
        F.upper(dash_token(topic, 3)).alias("sensor"),
        dash_token(topic, 4).alias("metric"),
        "ts",
        "value",
    )


def _numeric_records(messages: DataFrame) -> DataFrame:
    parsed = _payload_columns(messages)
    return (parsed
            .filter(is_reading_topic(F.col("topic")) & F.col("_num").isNotNull())
            .select(*MESSAGE_KEY, "ts", F.col("_num").alias("value")))


def payload_readings(messages: DataFrame) -> DataFrame:
    """Readings from broker records, without removing repeated records.

    A record is a reading when its topic has at least five '-' tokens, token 1
    is ``sensors`` and token 3 upper-cased is a known sensor, and its payload
    is UTF-8 text holding a finite decimal number. Namespace, device and metric
    come from tokens 0, 2 and 4; the sensor is upper-cased.
    """
    return _reading_columns(_numeric_records(messages))


def ingest_payloads(messages: DataFrame) -> DataFrame:
    """One reading per distinct broker record with a numeric payload.

    The reading filter runs before de-duplication, so only readings cross the
    shuffle on the record key, and only the key, time and value travel: the
    topic tokens are derived after the shuffle, which keeps the aggregate on
    fixed-width buffers (hash aggregate, no sort). Copies are looked for after
    the shuffle alone, as in ``distinct_records``.
    """
    records = brought_together(_numeric_records(messages), *MESSAGE_KEY)
    return _reading_columns(records.dropDuplicates(MESSAGE_KEY))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Every record with a ``reason``: null for readings, 'topic' or 'value'.

    Reading columns are filled for readings only.
    """
    parsed = _payload_columns(messages).withColumn("_tok", dash_tokens(F.col("topic")))
    topic_ok = is_reading_topic(F.col("topic"))
    reason = (F.when(~topic_ok, F.lit("topic"))
              .when(F.col("_num").isNull(), F.lit("value")))
    return parsed.select(
        *MESSAGE_KEY,
        F.col("ts").alias("timestamp"),
        F.col("_raw").alias("value_bytes"),
        F.when(topic_ok, F.get("_tok", 0)).alias("namespace"),
        F.when(topic_ok, F.get("_tok", 2)).alias("device_id"),
        F.when(topic_ok, F.upper(F.get("_tok", 3))).alias("sensor"),
        F.when(topic_ok, F.get("_tok", 4)).alias("metric"),
        F.col("ts"),
        F.col("_num").alias("value"),
        reason.alias("reason"),
    )


def split_readings(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Readings and quarantined records of ``classify_messages`` output."""
    readings = classified.filter(F.col("reason").isNull()).select(*READING_COLUMNS)
    quarantine = classified.filter(F.col("reason").isNotNull()).select(
        "topic", "timestamp", F.col("value_bytes").alias("value"), "partition", "offset",
        "reason")
    return readings, quarantine


# ---------------------------------------------------------------- relay lines

def _line_fields(line: Column) -> Column:
    # At most three parts: a third comma stays inside the value.
    return F.split(line, ",", 3)


def classify_lines(lines: DataFrame, upper_sensor: bool = False) -> DataFrame:
    """Parse ``topic,epoch_ms,value`` lines; ``error`` names the first failed check.

    Checks run in the order fields, time, value, topic. For good lines the
    reading columns are filled; for malformed lines they are all null.
    """
    parts = _line_fields(F.col("line"))
    staged = lines.select(
        "source", "line_no",
        parts.alias("_parts"),
    ).select(
        "source", "line_no", "_parts",
        parse_epoch_ms(F.get("_parts", 1)).alias("_ms"),
        parse_decimal(F.get("_parts", 2)).alias("_num"),
        dash_tokens(F.get("_parts", 0)).alias("_tok"),
    )
    error = (F.when(F.size("_parts") < 3, F.lit("fields"))
             .when(F.col("_ms").isNull(), F.lit("time"))
             .when(F.col("_num").isNull(), F.lit("value"))
             .when(F.size("_tok") < 5, F.lit("topic")))
    sensor = F.get("_tok", 3)
    if upper_sensor:
        sensor = F.upper(sensor)
    good = error.isNull()
    return staged.select(
        "source", "line_no",
        F.when(good, F.get("_tok", 2)).alias("device_id"),
        F.when(good, sensor).alias("sensor"),
        F.when(good, F.get("_tok", 4)).alias("metric"),
        F.when(good, from_epoch_ms(F.col("_ms"))).alias("ts"),
        F.when(good, F.col("_num")).alias("value"),
        error.alias("error"),
    )


def ingest_lenient(lines: DataFrame) -> DataFrame:
    """Every distinct line, parsed with sensor case kept; bad lines carry ``error``."""
    return classify_lines(distinct_records(lines), upper_sensor=False)


def good_lines(classified: DataFrame) -> DataFrame:
    """Readings among classified lines."""
    return classified.filter(F.col("error").isNull()).drop("error")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines among classified lines, with their error."""
    return classified.filter(F.col("error").isNotNull()).select("source", "line_no", "error")


def ingest_strict(lines: DataFrame) -> DataFrame:
    """Readings from distinct lines, sensor upper-cased; any bad line fails the job.

    The check is part of the plan itself: evaluating a malformed line raises
    an error naming its source, line number and failed check, so no rows are
    produced from a feed holding one.
    """
    classified = classify_lines(distinct_records(lines), upper_sensor=True)
    guard = F.when(F.col("error").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(
            F.lit("malformed relay line "), F.col("source"), F.lit(":"),
            F.col("line_no").cast("string"), F.lit(" ("), F.col("error"), F.lit(")"))
        ).cast("boolean"))
    return classified.filter(guard).drop("error")


def event_time(lines: DataFrame) -> DataFrame:
    """Event time of each distinct line from its millisecond field.

    Lines with fewer than two commas or a time field that is not ``-?digits``
    give no row. Values are taken as written.
    """
    parts = _line_fields(F.col("line"))
    ms = parse_epoch_ms(F.get(parts, 1))
    return (distinct_records(lines)
            .select("source", "line_no", F.when(F.size(parts) >= 3, ms).alias("_ms"))
            .filter(F.col("_ms").isNotNull())
            .select("source", "line_no", from_epoch_ms(F.col("_ms")).alias("ts")))


def rejects_report(lines: DataFrame) -> DataFrame:
    """Rejected lines per source and reason, with the source's total and share.

    One aggregation per source counts all lines and each reason at once; the
    counts are then unpivoted, so no join is needed.
    """
    classified = ingest_lenient(lines)
    counts = classified.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("error") == F.lit(e)).alias(e) for e in LINE_ERRORS],
    )
    stacked = counts.unpivot(["source", "total"], LINE_ERRORS, "error", "rejected")
    return (stacked.filter(F.col("rejected") > 0)
            .select("source", "error", F.col("rejected").cast("long").alias("rejected"),
                    F.col("total").cast("long").alias("total"),
                    (F.col("rejected") / F.col("total")).alias("share")))


def quarantine_report(messages: DataFrame, window: str = "1 hour") -> DataFrame:
    """Quarantined broker records per topic, hour and reason, with the topic's total.

    Classifies each distinct record as in ``classify_messages`` and counts,
    in one aggregation per topic and hour, all records and the records of
    each reason; the reason counts are then unpivoted, so no join is needed.
    Rows only for reasons that occur.
    """
    from fleetlens.operators.windows import duration_us
    from fleetlens.sources.broker import dedup_messages

    size_us = duration_us(window)
    classified = classify_messages(dedup_messages(messages))
    micros = F.unix_micros(F.col("timestamp"))
    counts = (classified.groupBy("topic", (micros - F.pmod(micros, F.lit(size_us))).alias("_start"))
              .agg(F.count(F.lit(1)).alias("total"),
                   *[F.count_if(F.col("reason") == F.lit(r)).alias(f"_r_{r}")
                     for r in ("topic", "value")]))
    stacked = counts.unpivot(["topic", "_start", "total"], ["_r_topic", "_r_value"], "_reason",
                             "quarantined")
    return (stacked.filter(F.col("quarantined") > 0)
            .select("topic", F.timestamp_micros(F.col("_start")).alias("window_start"),
                    F.regexp_replace("_reason", "^_r_", "").alias("reason"),
                    F.col("quarantined").cast("long").alias("quarantined"),
                    F.col("total").cast("long").alias("total"),
                    (F.col("quarantined") / F.col("total")).alias("share")))
