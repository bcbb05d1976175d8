"""Read a stored log as a stream.

A file stream takes each new file of a table as input of a micro-batch, so a job runs over
history exactly as over a live feed. It remembers in its checkpoint which files it has
read; files that are added later are the input of the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetlens.sources.tables import table_path


def read_replay(spark: SparkSession, folder: str, schema: StructType,
                files_per_trigger: int | None = 1) -> DataFrame:
    """A stream over the files of a folder, oldest first; without a number, all new files at once."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str, schema: StructType,
                 files_per_trigger: int | None = 1000) -> DataFrame:
    """A stored table, one file or a folder of files, as a stream.

    The path is written as a pattern that fits the table alone, because a file stream
    accepts a single file only as the match of a pattern.
    """
    return read_replay(spark, f"{table_path(root, name)[:-1]}[t]", schema, files_per_trigger)
