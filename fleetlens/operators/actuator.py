"""Actuator commands: current mode per device and the timeline of mode changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.sequences import value_changes
from fleetlens.sources.tables import distinct_records

# The one payload that switches the indicator to blinking; anything else is off.
BLINK_PAYLOAD = "yes"


def command_mode(payload_col: str = "payload") -> F.Column:
    """'blink' for exactly 'yes' (case, blanks and Unicode form matter), else 'off'."""
    exact = F.col(payload_col).isNotNull() & (F.col(payload_col) == F.lit(BLINK_PAYLOAD))
    return F.when(exact, F.lit("blink")).otherwise(F.lit("off"))


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command ``seq``; repeated rows are copies."""
    return distinct_records(commands)


def actuator_state(commands: DataFrame) -> DataFrame:
    """Latest command per device (largest ts, ties by largest seq) and its mode.

    ``max_by`` merges partially on each map task, so a busy device costs one
    small buffer per task rather than a sorted group.
    """
    latest = (distinct_commands(commands).groupBy("device_id")
              .agg(F.max_by(F.struct("ts", "seq", "payload"), F.struct("ts", "seq")).alias("_c")))
    return latest.select("device_id", "_c.ts", "_c.seq", "_c.payload").withColumn(
        "mode", command_mode())


def actuator_mode_changes(commands: DataFrame) -> DataFrame:
    """One row per command that is its device's first or changes the mode."""
    modes = distinct_commands(commands).select("device_id", "ts", "seq",
                                               command_mode().alias("mode"))
    return value_changes(modes, ["device_id"], ["ts", "seq"], "mode").select(
        "device_id", "ts", "seq", "mode")


def flag_mode(changes: DataFrame) -> DataFrame:
    """Each device's last flag change and the indicator mode it implies."""
    last = (changes.groupBy("device_id")
            .agg(F.max_by(F.struct("ts", "flag"),
                          F.struct("ts", "topic", "partition", "offset")).alias("_c")))
    return last.select("device_id", "_c.ts", "_c.flag").withColumn(
        "mode", F.when(F.col("flag") == F.lit("yes"), F.lit("blink")).otherwise(F.lit("off")))
