"""Exactly-once landing of replayed or live records into Parquet tables.

A streaming query reads new records micro-batch by micro-batch; its
``foreachBatch`` keeps only records whose key is not yet in the target
table and appends them. The checkpoint records which input was processed,
and the anti-join makes a re-executed batch (after a failure or a stop)
harmless, so a restarted job neither loses nor repeats rows. Tables are
partitioned by event date; the check reads only the dates present in the
batch (a handful of values), so its cost follows the batch, not the table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first rows; a table that can't be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def new_rows(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
             partition_by: Sequence[str] = ()) -> DataFrame:
    """Rows of ``df`` whose ``keys`` are not yet in the table at ``path``.

    With one partition column among the keys, only the table partitions
    holding the batch's values of it are read for the check.
    """
    existing = read_if_exists(spark, path)
    if existing is None:
        return df
    if len(partition_by) == 1 and partition_by[0] in keys:
        column = partition_by[0]
        existing = existing.join(df.select(column).distinct(), column, "left_semi")
    return df.join(existing.select(*keys), list(keys), "left_anti")


def append_new(spark: SparkSession, df: DataFrame, path: str, keys: Sequence[str],
               partition_by: Sequence[str] = ()) -> None:
    """Append rows of ``df`` whose ``keys`` are not yet in the table at ``path``."""
    append(new_rows(spark, df, path, keys, partition_by), path, partition_by)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_version(df: DataFrame, root: str, number: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` to a folder of its own below ``root``, then record it under ``number``.

    Only recorded folders count, so a stop during the write leaves nothing that anyone reads.
    No folder is ever rewritten.
    """
    path = f"{root}/version={number}/attempt=a{uuid.uuid4().hex}"
    append(df, path, partition_by)
    (df.sparkSession.createDataFrame([(number, path, time.time_ns())], "number long, path string, at long")
     .coalesce(1).write.mode("append").parquet(f"{root}/_versions"))


def recorded(spark: SparkSession, root: str, after: int | None = None) -> dict[int, str]:
    """Number and folder of the writes recorded below ``root``, in order.

    A batch that was stopped and run again may have several. The first finished one counts:
    a later one may miss rows that had already landed when it ran.
    """
    versions = read_if_exists(spark, f"{root}/_versions")
    if versions is None:
        return {}
    first = versions.groupBy("number").agg(F.min_by("path", "at").alias("path"))
    return {r.number: r.path for r in sorted(first.collect()) if after is None or r.number > after}


def read_versions(spark: SparkSession, root: str, schema: StructType | str | None = None,
                  after: int | None = None) -> DataFrame | None:
    """Rows of all writes recorded below ``root`` with their ``version``; None if there are none.

    With ``after`` only those of later numbers. A ``schema`` is needed where all may be empty.
    """
    paths = list(recorded(spark, root, after).values())
    if not paths:
        return None
    reader = spark.read.option("basePath", root)
    if schema is not None:
        whole = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        reader = reader.schema(StructType([*whole.fields, StructField("version", LongType())]))
    return reader.parquet(*paths).drop("attempt")


def latest_version(spark: SparkSession, root: str, schema: StructType | None = None,
                   before: int | None = None) -> DataFrame | None:
    """The state table as last recorded below ``root``; a ``schema`` is needed where it may be empty.

    With ``before`` it is the state that the batch of this number starts from.
    """
    versions = {n: path for n, path in recorded(spark, root).items() if before is None or n < before}
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(versions[max(versions)]) if versions else None


def write_dates(df: DataFrame, dates: DataFrame, root: str, number: int, partition_by: Sequence[str] = ()) -> None:
    """Replace all rows of the given ``event_date`` values in the table below ``root`` by ``df``.

    A date without rows in ``df`` becomes empty.
    """
    write_version(df, root, number, [*partition_by, "event_date"])
    # Until its dates are recorded here, a version does not count.
    write_version(dates.coalesce(1), f"{root}/_dates", number)


def read_dates(spark: SparkSession, root: str, schema: str) -> DataFrame | None:
    """Rows of each date's last version. Versions of a date are folders, so older ones are not read."""
    versions = read_versions(spark, root, schema)
    dates = read_versions(spark, f"{root}/_dates", "event_date date")
    if versions is None or dates is None:
        return None
    last = dates.groupBy("event_date").agg(F.max("version").alias("version"))
    return versions.join(F.broadcast(last), ["event_date", "version"]).drop("version")


def run_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                once: bool = True):
    """Run ``handle`` on every micro-batch of ``stream``.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the query is returned.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
