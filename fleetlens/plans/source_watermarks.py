"""Windows that close once every source has passed them.

Spark's own watermark follows the latest time seen in any source, so a source that lags behind
the others loses its rows. Here each source has a time that it has reached, and the watermark is
the earliest of these. A source that is further behind the latest one than ``idle_s`` counts as
idle and holds nothing back: a relay file that has ended must not keep windows open for ever.

Between micro-batches three recorded tables carry on: what each source has reached, the readings
that open windows still need, and the statistics of closed windows. A batch that is stopped and run
again starts from the state before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.windows import duration_us, sliding_stats
from fleetlens.plans.landing import latest_version, read_versions, run_batches, write_version


def close_windows(readings: DataFrame, keys: Sequence[str], source: str, size: str, slide: str, out: str,
                  idle_s: int = 3600) -> DataFrame:
    """Statistics of all windows that have closed, each of them delivered once.

    ``readings`` is a stream with ``ts``, ``value``, the keys and the source; equal rows are copies and count
    once. A reading that comes after its source's own time can still miss windows, as can those of a
    source first seen after the others have passed.
    """
    spark, columns = readings.sparkSession, readings.schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = latest_version(spark, f"{out}/sources", before=batch_id)
        waiting = latest_version(spark, f"{out}/waiting", columns, before=batch_id)
        reached = batch.select(source, F.unix_micros("ts").alias("reached"))
        rows, closed = batch, None
        if before is not None:
            reached = reached.unionByName(before.select(source, "reached"))
            rows = rows.unionByName(waiting)
            closed = before.agg(F.max("watermark")).first()[0]
        reached = reached.groupBy(source).agg(F.max("reached").alias("reached")).persist()
        latest = reached.agg(F.max("reached")).first()[0]
        if latest is None:
            return
        active = F.col("reached") >= F.lit(latest - idle_s * 1_000_000)
        watermark = reached.filter(active).agg(F.min("reached")).first()[0]
        if closed is not None:
            watermark = max(watermark, closed)

        rows = rows.distinct().persist()
        end = F.unix_micros("window_end")
        due = end <= F.lit(watermark)
        if closed is not None:
            due = due & (end > F.lit(closed))
        write_version(sliding_stats(rows, keys, size, slide).filter(due), f"{out}/closed", batch_id)
        write_version(rows.filter(F.unix_micros("ts") > F.lit(watermark - duration_us(size))), f"{out}/waiting", batch_id)
        write_version(reached.withColumn("watermark", F.lit(watermark)), f"{out}/sources", batch_id)
        rows.unpersist()
        reached.unpersist()

    run_batches(readings, handle, f"{out}/checkpoint/windows")
    fields = ", ".join(f"{k} {columns[k].dataType.simpleString()}" for k in keys)
    schema = f"{fields}, window_end timestamp, n long, avg double, min double, max double"
    stats = read_versions(spark, f"{out}/closed", schema)
    return spark.createDataFrame([], schema) if stats is None else stats.drop("version")
