"""Exact top-k search by inner product, without random access.

Every dimension is a list of vectors sorted by that component, best first from either end
as the query's sign asks. All lists are read down side by side. What has been read gives
each vector a lower and an upper bound: for a component not read yet, the list's last
value and the value where reading stands. Once no more than a few vectors can still reach
the k-th best lower bound, reading stops and only their full scores are worked out.

Vectors are handled in blocks, as matrices, so the bounds of many queries come from one
product. Vectors are shuffled once, into parts of many thousands; each block of queries is
sent to every part, and the best of each meeting are merged by score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

#: Queries in a block, about.
QUERIES = 2048
#: Vectors in a part, about. Every part gets its own copy of the queries.
VECTORS = 1 << 15
#: Queries whose bounds are held at once.
AT_ONCE = 256
#: Shares of the lists after which bounds are compared.
DEPTHS = (1 / 4, 9 / 10, 1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of id and vector as one row of ids, matrix and the matrix's kind of number; shorter vectors are filled up with zeros."""
    for batch in batches:
        if batch.num_rows:
            vectors = batch.column("vector")
            lengths = np.diff(vectors.offsets.to_numpy())
            own = vectors.flatten().to_numpy()
            kind = "<i4" if not len(own) or -(1 << 31) <= own.min() and own.max() < 1 << 31 else "<i8"
            matrix = np.zeros((len(lengths), max(1, lengths.max())), kind)
            matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = own
            yield pa.RecordBatch.from_arrays(
                [pa.array([batch.column("id").to_numpy().astype("<i8").tobytes()]), pa.array([matrix.tobytes()]), pa.array([kind])],
                ["ids", "matrix", "kind"],
            )


def _unpack(ids: bytes, matrix: bytes, kind: str) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    return own, np.frombuffer(matrix, kind).reshape(len(own), -1)


def _largest(m: np.ndarray) -> int:
    return max(int(m.max()), -int(m.min()))


def check_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Raise an error if the score of a query and another vector does not fit a long."""
    sizes = np.abs(vectors.astype(float)).T
    for i in range(0, len(queries), AT_ONCE):
        # only these can be too large; the bound leaves room for rounding
        large = np.abs(queries[i : i + AT_ONCE].astype(float)) @ sizes >= 1 << 62
        for q, v in np.argwhere(large & (query_ids[i : i + AT_ONCE][:, None] != ids)).tolist():
            score = sum(a * b for a, b in zip(queries[i + q].tolist(), vectors[v].tolist()))
            if not -(1 << 63) <= score < 1 << 63:
                raise OverflowError(f"the score of vectors {query_ids[i + q]} and {ids[v]} does not fit a long: {score}")


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each query: its id, and ids and scores of its best vectors, ties to the smaller id."""
    width, n = max(queries.shape[1], vectors.shape[1]), len(ids)
    queries, vectors = (np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(np.int64) for m in (queries, vectors))
    most = _largest(queries) * _largest(vectors) * width
    # floating numbers multiply fastest, and are exact up to their number of digits
    exact = np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64
    lowest = -(1 << 63) if exact is np.int64 else -np.inf
    depths = DEPTHS
    if most >= 1 << 62:  # bounds might not fit, but full scores do: a sum that overflows on its way still ends right
        check_scores(query_ids, queries, ids, vectors)
        depths = DEPTHS[-1:]
    x = vectors.astype(exact)
    lists = np.sort(x, axis=0)
    left = np.arange(len(query_ids))
    for share in depths:
        depth = min(n, max(1, int(share * n)))
        top, bottom = lists[n - depth], lists[depth - 1]
        upper_of = np.hstack([np.maximum(x, top), np.minimum(x, bottom)]).T
        lower_of = np.hstack([np.where(x >= top, x, lists[0]), np.where(x <= bottom, x, lists[-1])]).T
        going_on = []
        for i in range(0, len(left), AT_ONCE):
            part = left[i : i + AT_ONCE]
            q = queries[part].astype(exact)
            signed = np.hstack([np.maximum(q, 0), np.minimum(q, 0)])
            own = query_ids[part][:, None] == ids
            upper = np.where(own, lowest, signed @ upper_of)
            lower = upper if depth == n else np.where(own, lowest, signed @ lower_of)
            bar = np.partition(lower, n - k, axis=1)[:, n - k] if n > k else np.full(len(part), lowest)
            may = (upper >= bar[:, None]) & ~own
            done = (may.sum(axis=1) <= 4 * k) | (depth == n)
            going_on.append(part[~done])
            for row in np.flatnonzero(done).tolist():
                at = np.flatnonzero(may[row])
                scores = vectors[at] @ queries[part[row]]
                order = np.lexsort((ids[at], -scores))[:k]
                yield np.full(len(order), query_ids[part[row]]), ids[at][order], scores[order]
        left = np.concatenate(going_on) if going_on else left[:0]
        if not len(left):
            break


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str, vector_column: str) -> DataFrame:
    """``query_id, rank, <id>, score``: for each query its ``k`` best vectors by integer inner product.

    Both frames hold an id and an array of integers under the same names. A vector with a
    query's own id is no answer to it. Equal scores go to the smaller id. Rows without an
    id or a vector take no part, and shorter vectors count as filled up with zeros. Of
    queries with equal ids the smallest vector is taken; repeated vectors all count. A
    score that does not fit a long is an error.
    """
    given = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector")]
    rows = vectors.select(*given).where("id is not null and vector is not null")
    asked = queries.select(*given).where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERIES))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    # All vectors of a task go to one part, so a task that runs again sends the same ones there.
    tasks, n = rows.select(F.spark_partition_id().alias("task")).agg(F.max("task") + 1, F.count("*")).first()
    parts = max(1, min(tasks or 0, -(-n // VECTORS)))
    dealt = rows.mapInArrow(_pack, "ids binary, matrix binary, kind string").withColumn("part", F.spark_partition_id() % parts)
    of_queries = (
        asked.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, matrix = _unpack(*(batch.column(c)[i].as_py() for c in ("ids", "matrix", "kind")))
                asking = pa.RecordBatch.from_struct_array(batch.column("queries")[i].values)
                own = _unpack(*(c[0].as_py() for c in next(_pack(iter([asking]))).columns))
                found = [np.concatenate(c) for c in zip(*best(*own, ids, matrix, k))]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in found], ["query_id", "id", "score"])

    found = of_queries.join(dealt, "part").mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )
