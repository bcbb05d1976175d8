"""Event-time helpers; all arithmetic is on epoch values, independent of zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    """Timestamp from epoch milliseconds."""
    return F.timestamp_millis(ms)


def floor_ms(ms: Column, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ms``."""
    return ms - F.pmod(ms, F.lit(step_ms))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return from_epoch_ms(floor_ms(epoch_ms(ts), 3_600_000))
