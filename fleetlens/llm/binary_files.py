"""Binary files written and read by Spark's own writers and readers.

Executors share only what Spark's file systems reach, so Python does not open these
files. The text writer copies a string's bytes as they are and ends each row with the
line separator. One row to a file, with the file format's last four bytes as the
separator, therefore gives exactly the wanted bytes, under Spark's commit protocol: a
task that is lost or runs twice leaves no partial or second file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def write_files(data: DataFrame, column: str, ending: bytes, folder: str) -> None:
    """Write each row's bytes as one file of a new folder; every value ends with ``ending``."""
    body: Column = F.expr(f"left(`{column}`, length(`{column}`) - {len(ending)})")
    (
        data.select(body.cast("string").alias("value"))
        .write.option("maxRecordsPerFile", 1)
        .option("encoding", "ISO-8859-1")
        .option("lineSep", ending.decode("latin-1"))
        .text(folder)
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of each file that has bytes."""
    return spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "content")
