"""Schemas of the stored tables and of the reading record.

Reading tables with a declared schema avoids inference at scale and pins the
types the operators expect.
"""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

LINES = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
])

MQTT_LOG = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("qos", T.IntegerType()),
    T.StructField("retain", T.BooleanType()),
    T.StructField("msg_id", T.LongType()),
])

SAMPLES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ready", T.BooleanType()),
    T.StructField("bh_lux", T.DoubleType()),
    T.StructField("rpr_lux", T.DoubleType()),
    T.StructField("proximity", T.DoubleType()),
    T.StructField("dps_temp", T.DoubleType()),
    T.StructField("pressure", T.DoubleType()),
    T.StructField("co2", T.DoubleType()),
    T.StructField("scd_temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])

FRAMES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("light", T.BinaryType()),
    T.StructField("prs", T.BinaryType()),
    T.StructField("tmp", T.BinaryType()),
    T.StructField("light_prox", T.BinaryType()),
    T.StructField("air", T.BinaryType()),
    T.StructField("polls", T.ArrayType(T.BinaryType())),
])

CALIBRATIONS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("coef", T.BinaryType()),
    T.StructField("osr_p", T.IntegerType()),
    T.StructField("osr_t", T.IntegerType()),
])

COMMANDS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("payload", T.StringType()),
])

READINGS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("namespace", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("sensor", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
])

TABLES = {
    "messages": MESSAGES,
    "lines": LINES,
    "mqtt_log": MQTT_LOG,
    "samples": SAMPLES,
    "frames": FRAMES,
    "calibrations": CALIBRATIONS,
    "commands": COMMANDS,
}

# Natural identity of a row in each table; rows sharing it are copies.
RECORD_KEYS = {
    "messages": ["topic", "partition", "offset"],
    "lines": ["source", "line_no"],
    "mqtt_log": ["msg_id"],
    "samples": ["seq"],
    "frames": ["seq"],
    "calibrations": ["device_id", "ts"],
    "commands": ["seq"],
}

# Identity of a broker record, used as the stable tie-breaker after event time.
MESSAGE_KEY = ["topic", "partition", "offset"]
