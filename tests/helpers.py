"""Small builders for hand-made test rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.sources.tables import read_table

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 5, 4, 0, 0, 0, tzinfo=UTC)


def at(seconds: float) -> dt.datetime:
    """A time ``seconds`` after a fixed base instant."""
    return BASE + dt.timedelta(seconds=seconds)


def message_rows(rows):
    """Broker records from ``(topic, seconds, payload, offset)`` tuples."""
    return [(t, at(s), None if p is None else (p.encode() if isinstance(p, str) else p), 0, o)
            for t, s, p, o in rows]


MESSAGE_DDL = "topic string, timestamp timestamp, value binary, partition int, offset long"


def in_parts(spark, sf, name, folder, parts):
    """Write some tenths of a stored table as files of the same table in another folder."""
    table = read_table(spark, sf, name)
    tenth = F.pmod(F.xxhash64(*table.columns[:1], *table.columns[2:3]), F.lit(10))
    for part in parts:
        table.filter(tenth == part).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
