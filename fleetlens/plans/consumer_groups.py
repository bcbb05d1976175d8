"""Consumer groups over a stored broker log: each reads every record once, independently of others.

A group's position is a set of committed offsets. Offsets may arrive out of order and exports of
the log overlap, so the highest offset is not enough. The set is kept as bitmaps, one for each
topic, partition and ``1 << BITS`` offsets. A batch looks only at the bitmaps of its own offsets,
so what it costs follows the batch and not what the group has read before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.binary import byte_at
from fleetlens.plans.landing import read_versions, run_batches, write_version
from fleetlens.schemas import MESSAGES
from fleetlens.sources import broker

# Offsets that one bitmap covers, as a power of 2.
BITS = 15

_PLACE = ["topic", "partition", "_bucket"]
_COMMITTED = "topic string, partition int, _bucket long, _bits binary"


def _with_place(records: DataFrame) -> DataFrame:
    return (records.withColumn("_bucket", F.shiftright("offset", BITS))
            .withColumn("_bit", F.col("offset").bitwiseAND((1 << BITS) - 1)))


def uncommitted(records: DataFrame, committed: DataFrame | None) -> DataFrame:
    """Records whose offsets are not in the bitmaps."""
    if committed is None:
        return records
    placed = _with_place(records)
    own = (committed.join(placed.select(*_PLACE).distinct(), _PLACE, "left_semi")
           .groupBy(*_PLACE).agg(F.bitmap_or_agg("_bits").alias("_bits")))
    byte = byte_at(F.col("_bits"), F.floor(F.col("_bit") / 8).cast("int"))
    is_set = F.call_function("shiftright", byte, (F.col("_bit") % 8).cast("int")).bitwiseAND(1) == 1
    return (placed.join(own, _PLACE, "left").filter(F.col("_bits").isNull() | ~is_set)
            .select(*records.columns))


def offsets_of(records: DataFrame) -> DataFrame:
    """The bitmaps of the records' offsets."""
    return _with_place(records).groupBy(*_PLACE).agg(F.bitmap_construct_agg("_bit").alias("_bits"))


def committed_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The bitmaps recorded below ``root`` by batches before this one."""
    committed = read_versions(spark, root, _COMMITTED)
    return None if committed is None else committed.filter(F.col("version") < batch_id).drop("version")


def consume(stream: DataFrame, select: Callable[[DataFrame], DataFrame], out: str, group: str) -> DataFrame:
    """Read what is new to ``group``; returns all records that it has read so far.

    Records and offsets of a batch are recorded writes under the batch's number. A batch that was
    stopped is run again with the offsets committed before it, so it neither loses nor repeats any.
    The offsets are those of the written records, so a batch is never kept in memory as a whole.
    """
    spark: SparkSession = stream.sparkSession
    home = f"{out}/groups/{group}"

    def handle(batch: DataFrame, batch_id: int) -> None:
        committed = committed_before(spark, f"{home}/offsets", batch_id)
        write_version(uncommitted(broker.dedup_messages(batch), committed), f"{home}/records", batch_id)
        written = read_versions(spark, f"{home}/records", MESSAGES, batch_id - 1)
        write_version(offsets_of(written), f"{home}/offsets", batch_id)

    run_batches(select(stream), handle, f"{home}/checkpoint")
    records = read_versions(spark, f"{home}/records", MESSAGES)
    return spark.createDataFrame([], MESSAGES) if records is None else records.drop("version")
