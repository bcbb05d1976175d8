"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from fleetlens.session import checkpoint_root


def cut(frame: DataFrame) -> DataFrame:
    """Compute a frame once and read it from the cluster's shared checkpoint folder from then on."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
    return row[0], row[1] or 0


def components(edges: DataFrame) -> DataFrame:
    """``a, b`` where ``b`` is the smallest node that ``a`` is connected to; nodes that are smallest themselves are left out.

    Edges are rows of two numbers ``a`` and ``b``. Each round links the larger neighbours of
    every node to its smallest neighbour, then its smaller ones, until only stars are left.
    Smallest neighbours are found by aggregation, so no task gathers the neighbours of one
    node, and the number of edges never grows.
    """
    edges = cut(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(edges)
    while now[0] and now != before:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut(small.union(smallest.select("a", F.col("m").alias("b"))).distinct())
        before, now = now, _state(edges)
    return edges
