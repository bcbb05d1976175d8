"""Read the stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table; known tables are read with their declared schema.

    Scan splits follow the files and row groups, and the stored row order is
    kept within a split, which replays rely on.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(root, name))


def brought_together(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one partition, in as many partitions as the session sets for shuffles.

    Without a number Spark merges partitions by their compressed size. Comparing rows takes more
    than ten times that in memory, so tasks would need more of it the larger the table is.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record of a table whose repeated records are verbatim copies.

    Rows sharing a table's record key (``RECORD_KEYS``) are whole-row copies
    (overlapping exports, replays), so removing whole-row duplicates keeps
    exactly one row per key. Grouping on the whole row keeps the aggregate a
    hash aggregate; keeping one row per key with ``dropDuplicates`` would carry
    text and binary columns through ``first`` and force a sort-based aggregate.

    Rows are brought together before they are compared. Few are copies, so comparing
    them within each scan first would hold nearly all rows of the scan in memory.
    """
    return brought_together(df, *df.columns).distinct()
