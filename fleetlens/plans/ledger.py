"""What a job has delivered, as a log of marked records.

Input that comes late may change results that were already delivered. A job then delivers the
difference, each record marked by ``kind``:

* ``first``: a result that was not there before
* ``correction``: takes the place of the record with the same key
* ``withdrawn``: the record no longer holds; it is repeated as it was

A consumer that keeps the last record of each key and drops the withdrawn ones has exactly the
results of one run over all input. The log is also the job's memory between runs: what was in
force before the earliest new reading is where a device's computation goes on. Each delivery
is one recorded write, so it counts as a whole or not at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.plans.landing import read_versions, write_version

FIRST, CORRECTION, WITHDRAWN = "first", "correction", "withdrawn"


def in_force(spark: SparkSession, root: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The records delivered below ``root`` that still hold."""
    entries = read_versions(spark, root, f"{schema}, kind string")
    if entries is None:
        return spark.createDataFrame([], schema)
    columns = StructType.fromDDL(schema).fieldNames()
    rest = F.struct(*[c for c in columns if c not in keys], "kind")
    last = entries.groupBy(*keys).agg(F.max_by(rest, "version").alias("_last"))
    return last.select(*keys, "_last.*").filter(F.col("kind") != WITHDRAWN).select(*columns)


def differences(results: DataFrame, before: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What to deliver so that ``results`` hold where ``before`` held; columns of ``results`` and ``kind``."""
    rest = [c for c in results.columns if c not in keys]
    new, old = results.select(*keys, F.struct(*rest).alias("_new")), before.select(*keys, F.struct(*rest).alias("_old"))
    kind = (F.when(F.col("_old").isNull(), F.lit(FIRST)).when(F.col("_new").isNull(), F.lit(WITHDRAWN))
            .otherwise(F.lit(CORRECTION)))
    return (new.join(old, list(keys), "full").filter(~F.col("_new").eqNullSafe(F.col("_old")))
            .select(*keys, F.coalesce("_new", "_old").alias("_row"), kind.alias("kind"))
            .select(*keys, "_row.*", "kind").select(*results.columns, "kind"))


def deliver(changes: DataFrame, root: str, number: int) -> None:
    """Append marked records to the log, one folder per topic, as one write."""
    write_version(changes.hint("rebalance", F.col("topic")), root, number, ["topic"])
