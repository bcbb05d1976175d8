"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where over half of its word shingles' hashes have
it set, so texts that share most shingles differ in few bits. Fingerprints that differ in
at most ``distance`` bits are linked.

Cut into ``distance + SAME`` blocks, two such fingerprints agree in at least ``SAME``
blocks whatever bits differ. Fingerprints are therefore grouped by each choice of
``SAME`` blocks and compared within groups. Groups return links of a spanning forest, not
pairs. Equal fingerprints count once from the start.

A group with more than ``DENSE`` different fingerprints is not compared in one task.
Its members meet at fingerprints in between instead: two that differ in at most
``distance`` bits both reach a common value by changing half as many. That takes a fixed
number of rows for each member, so the work stays in proportion to the group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.components import components, cut

SAME = 3
DENSE = 20_000
#: Shingles that are counted at once.
BLOCK = 1 << 16


def fingerprint(text: str, words: int) -> int:
    """Lower-case ASCII letters; words end at ASCII white space; no word gives 0."""
    from xxhash import xxh64_intdigest

    own = text.encode().lower().split()
    if not own:
        return 0
    line = b" ".join(own)
    ends = np.cumsum([len(w) + 1 for w in own]) - 1
    n = max(1, len(own) - words + 1)
    starts = [0, *(ends[: n - 1] + 1).tolist()]
    stops = ends[len(own) - n :].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(starts[i : i + BLOCK], stops[i : i + BLOCK])], "<u8")
        counts += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, words: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed number) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or "", words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    rows = texts.select(texts[id_column].cast("long").alias("id"), texts[text_column].alias("text"))
    return rows.mapInArrow(compute, "id long, fingerprint long")


def masks(distance: int) -> list[int]:
    """For each choice of ``SAME`` of the blocks, their bits."""
    edges = np.linspace(0, 64, distance + SAME + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SAME)]


def forest(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among different fingerprints, by breadth-first search."""
    links, left = [], members
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = np.array([root])
        while len(front) and len(left):
            near = (np.bitwise_count((left ^ front[:64, None]).view(np.uint64)) <= distance).any(axis=0)
            links += [(root, x) for x in left[near]]
            front, left = np.append(front[64:], left[near]), left[~near]
    return links


def _compare(batches: Iterator[pa.RecordBatch], distance: int, dense: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of equal keys; members of a run that is too long come out alone, as ``a`` with a null ``b``."""

    def rows(links: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
        b = pa.concat_arrays([pa.array(links[:, 1], pa.int64()), pa.nulls(len(alone), pa.int64())])
        return pa.RecordBatch.from_arrays([pa.array(np.append(links[:, 0], alone), pa.int64()), b], ["a", "b"])

    def runs(keys: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        ends = np.append(starts[1:], len(keys))
        links, alone = [], [np.zeros(0, np.int64)]
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            if b - a > dense:
                alone.append(own[a:b])
            else:
                links += forest(own[a:b], distance)
        return rows(np.array(links, np.int64).reshape(-1, 2), np.concatenate(alone))

    held_key, held, over = np.zeros(0, np.int64), np.zeros(0, np.int64), None
    for batch in batches:
        keys, own = (np.append(h, batch.column(c).to_numpy()) for h, c in ((held_key, "key"), (held, "fingerprint")))
        if over is not None:  # the run that was too long may go on
            n = np.searchsorted(keys != over, True)
            yield rows(np.zeros((0, 2), np.int64), own[:n])
            keys, own = keys[n:], own[n:]
            over = over if not len(keys) else None
        if not len(keys):
            held_key, held = keys, own
            continue
        last = len(keys) - np.searchsorted(keys[::-1] != keys[-1], True)
        if last:
            yield runs(keys[:last], own[:last])
        held_key, held = keys[last:], own[last:]
        if len(held) > dense:
            over = held_key[0]
            yield rows(np.zeros((0, 2), np.int64), held)
            held_key, held = held_key[:0], held[:0]
    if len(held_key):
        yield runs(held_key, held)


def _meet(dense: DataFrame, distance: int) -> DataFrame:
    """Links of fingerprints that reach a common value by changing half of ``distance`` bits each."""
    bits = [1 << i for i in range(64)]
    changes = np.array([sum(c) for n in range(distance // 2 + 1) for c in combinations(bits, n)], np.uint64).view(np.int64)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("a").to_numpy()
            for i in range(0, len(own), 64):
                part = own[i : i + 64]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(part, len(changes))), pa.array((part[:, None] ^ changes).reshape(-1))], ["a", "key"])

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, a = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            key, a = np.append(key[-1:], batch.column("key").to_numpy()), np.append(a[-1:], batch.column("a").to_numpy())
            same = key[1:] == key[:-1]
            pairs = np.unique(np.column_stack([a[:-1], a[1:]])[same], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    met = dense.mapInArrow(near, "a long, key long").repartition("key").sortWithinPartitions("key", "a")
    return met.mapInArrow(neighbours, "a long, b long").distinct()


def links(prints: DataFrame, distance: int, dense: int = DENSE) -> DataFrame:
    """Pairs ``a, b`` of fingerprints that join all that steps of at most ``distance`` bits connect, and no others."""
    if distance % 2:
        raise ValueError("the distance must be even")
    chosen = F.array(*(F.struct(F.lit(i).alias("i"), F.lit(m - (m >> 63 << 64)).alias("m")) for i, m in enumerate(masks(distance))))
    grouped = prints.select("fingerprint", F.explode(chosen).alias("c")).select(
        F.xxhash64("c.i", F.col("fingerprint").bitwiseAND(F.col("c.m"))).alias("key"), "fingerprint"
    )
    found = cut(
        grouped.repartition("key").sortWithinPartitions("key", "fingerprint")
        .mapInArrow(lambda b: _compare(b, distance, dense), "a long, b long").distinct()
    )
    alone = found.where("b is null").select("a").distinct()
    near = found.where("b is not null")
    return near if alone.isEmpty() else near.union(_meet(alone, distance))


def near_duplicates(
    texts: DataFrame, words: int = 4, distance: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    ``component_id`` is the smallest id among all rows reachable over links, its own
    included; it is null only where all of them lack an id. Texts without a word have
    fingerprint zero and are linked like any other. Repeated rows come out as often.
    """
    prints = cut(fingerprints(texts, words, id_column, text_column))
    different = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(links(different, distance)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    rooted = different.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    of_print = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
