"""A Merkle tree over a dataset: one digest for all rows, and a short proof for each.

Each source's rows, in order of id, are the leaves of a subtree; the subtrees' roots, in order
of source, are the leaves of the tree. Every ``WIDTH`` nodes in a row become one on the level above.

A leaf's place is found without sorting rows. Ids go into bitmaps, one for each source and
32,768 ids; they merge by aggregation. A directory holds how many ids lie in the bitmaps before.
The rank of an id is that number and the bits before its own. Nodes then meet in arrays of
``BLOCK`` slots, keyed by their place, and each array climbs ``LEVELS`` levels at once, so a
hot source is spread over as many tasks as it has arrays.

Digests are lower-case hexadecimal SHA-256 and enter other digests as that text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlens.functions.binary import byte_at
from fleetlens.llm.components import cut

WIDTH = 3
LEVELS = 6
BLOCK = WIDTH**LEVELS
#: Ids in a bitmap, as a power of 2.
BITS = 15

STEPS = "array<struct<before: binary, after: binary>>"
_STEPS = pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())]))


def leaf(*columns: str) -> Column:
    """Digest of a row: of each value its length in bytes, a colon and the value as text, or ``-`` for null."""
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _digest(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _climb(nodes: list[str], total: int) -> list[list[str]]:
    """An array's levels, up to where one node is left of the ``total`` on its level in the tree."""
    levels = [nodes]
    while total > 1 and len(levels) <= LEVELS:
        nodes = [_digest(nodes[i : i + WIDTH]) for i in range(0, len(nodes), WIDTH)]
        levels.append(nodes)
        total = -(-total // WIDTH)
    return levels


def _step(nodes: list[str], own: int) -> dict[str, bytes]:
    return {"before": bytes.fromhex("".join(nodes[:own])), "after": bytes.fromhex("".join(nodes[own + 1 :]))}


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tops = [_climb(n, t)[-1][0] for n, t in zip(batch.column("nodes").to_pylist(), batch.column("total").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), pa.array(tops, pa.string()), batch.column("total")], ["tree", "place", "node", "total"])


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot of an array the steps from it to the root; ``above`` are those from the array's top."""
    for batch in batches:
        for tree, block, nodes, total, above in zip(*(batch.column(c).to_pylist() for c in ("tree", "block", "nodes", "total", "above"))):
            levels, proofs = _climb(nodes, total)[:-1], []
            for i in range(len(nodes)):
                steps = []
                for level in levels:
                    first = i - i % WIDTH
                    steps.append(_step(level[first : first + WIDTH], i - first))
                    i //= WIDTH
                proofs.append(steps + above)
            places = range(block * BLOCK, block * BLOCK + len(nodes))
            yield pa.RecordBatch.from_arrays([pa.array([tree] * len(nodes)), pa.array(places, pa.int64()), pa.array(proofs, _STEPS)], ["tree", "place", "steps"])


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each tree, and its levels of arrays from the leaves up.

    ``nodes`` are ``tree, place, node, total``: places count from 0 to ``total``.
    """
    levels = []
    while True:
        slots = F.transform(F.sort_array(F.collect_list(F.struct("place", "node"))), lambda s: s["node"])
        block = F.floor(F.col("place") / BLOCK).alias("block")
        levels.append(cut(nodes.groupBy("tree", block).agg(slots.alias("nodes"), F.first("total").alias("total"))))
        tops = levels[-1].mapInArrow(_tops, "tree string, place long, node string, total long")
        nodes = tops.withColumn("total", F.ceil(F.col("total") / BLOCK))
        if levels[-1].where(F.col("total") > BLOCK).isEmpty():
            return nodes.select("tree", F.col("node").alias("root")), levels


def _prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, place, steps`` of all leaves, from the steps ``above`` each tree's root."""
    above = above.select("tree", F.lit(0).cast("long").alias("block"), F.col("steps").alias("above"))
    for level in reversed(levels):
        steps = level.join(above, ["tree", "block"]).mapInArrow(_proofs, f"tree string, place long, steps {STEPS}")
        above = steps.withColumnsRenamed({"place": "block", "steps": "above"})
    return steps


def places(ids: DataFrame) -> DataFrame:
    """Adds to different ``tree, id`` the ``place`` of the id in its tree, and the ``total`` of ids there."""
    bucket, bit = F.shiftright("id", BITS), F.col("id").bitwiseAND((1 << BITS) - 1)
    bitmaps = cut(ids.groupBy("tree", bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bits")))
    before = Window.partitionBy("tree").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = bitmaps.select("tree", "bucket", F.bitmap_count("bits").alias("n"))
    directory = counts.select(
        "tree", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("total")
    )
    # bits in the bytes before the id's own, then those below it in its byte
    byte = F.floor(bit / 8).cast("int")
    below = byte_at(F.col("bits"), byte).bitwiseAND(F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int")) - 1)
    rank = F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(below)
    return (
        ids.withColumn("bucket", bucket)
        .join(bitmaps.join(directory, ["tree", "bucket"]), ["tree", "bucket"])
        .select(*ids.columns, (F.col("before") + rank).alias("place"), "total")
    )


def build_manifest(rows: DataFrame, columns: list[str], id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """Id, source, ``leaf, subroot, root`` and the proof ``steps`` of every different row.

    A step holds the digests, as bytes, of the nodes before and after the row's own that become
    one with it. The first source is null, others follow in order of their UTF-8 bytes. Rows with the same id and source share a
    place, where their leaves in ascending order become one node; equal rows are one leaf. Rows
    without an id have no place, and nulls for all but the leaf. Ids are whole numbers. A table
    without ids has no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = cut(rows.select(tree.alias("tree"), F.col(id_column).cast("long").alias("id"), leaf(*columns).alias("leaf")))
    by_id = leaves.where("id is not null").groupBy("tree", "id").agg(F.sort_array(F.collect_set("leaf")).alias("leaves"))
    one = F.sha2(F.array_join("leaves", "").cast("binary"), 256)
    placed = cut(places(by_id).withColumn("node", F.when(F.size("leaves") == 1, F.col("leaves")[0]).otherwise(one)))

    subroots, levels = _grow(placed.select("tree", "place", "node", "total"))
    subroots = cut(subroots)
    # one row for each source
    order = F.row_number().over(Window.orderBy("tree")).cast("long") - 1
    sources = cut(subroots.select("tree", order.alias("place"), F.col("root").alias("node"), F.count("*").over(Window.partitionBy()).alias("total")))
    root, upper = _grow(sources.withColumn("tree", F.lit("")))
    top = root.first()
    start = root.select("tree", F.array().cast(STEPS).alias("steps"))
    above = sources.select("tree", "place").join(_prove(upper, start).drop("tree"), "place").drop("place")

    hexed = lambda nodes: F.unhex(F.array_join(nodes, ""))
    own = F.posexplode("leaves").alias("i", "leaf")
    shared = F.struct(hexed(F.slice("leaves", F.lit(1), F.col("i"))).alias("before"), hexed(F.slice("leaves", F.col("i") + 2, F.size("leaves"))).alias("after"))
    steps = F.when(F.size("leaves") == 1, F.col("steps")).otherwise(F.concat(F.array(shared), "steps"))
    proven = (
        placed.join(_prove(levels, above), ["tree", "place"])
        .select("tree", "id", "leaves", "steps", own)
        .select("tree", "id", "leaf", steps.alias("steps"))
        .join(subroots.withColumnRenamed("root", "subroot"), "tree")
        .withColumn("root", F.lit(top and top["root"]).cast("string"))
    )
    without = leaves.where("id is null").distinct()
    source = F.when(F.col("tree") != "", F.substr("tree", F.lit(2)))
    return proven.unionByName(without, allowMissingColumns=True).select(
        F.col("id").alias(id_column), source.alias(group_column), "leaf", "subroot", "root", "steps"
    )


def siblings_digest(steps: Column) -> Column:
    """One digest of all nodes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.lower(F.hex(F.concat(s["before"], s["after"])))), "").cast("binary"), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(
        steps, leaf, lambda node, s: F.sha2(F.concat(F.lower(F.hex(s["before"])), node, F.lower(F.hex(s["after"]))).cast("binary"), 256)
    )


def verify(rows: DataFrame, manifest: DataFrame, columns: list[str], id_column: str = "doc_id") -> DataFrame:
    """The manifest with ``folded_root``, to which the row now found under the id leads, and ``verified``.

    A row is verified if that is the root. Where several rows have an id, each is held against each
    entry of the manifest with it. Entries whose row is gone, or that have no place, are not verified.
    """
    now = rows.select(F.col(id_column).cast("long").alias(id_column), leaf(*columns).alias("_leaf"))
    found = manifest.join(now, id_column, "left").withColumn("folded_root", folded(F.col("_leaf"), F.col("steps"))).drop("_leaf")
    return found.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
