"""Token ids in compact binary files.

Ids are laid out in blocks of fixed size. In a block, the first bytes of all ids stand
together, then all second bytes, and so on; each of these planes is compressed with
zstandard alone. The high planes of ids are nearly constant and shrink to almost nothing.

A file holds, in this order (numbers little-endian but for the footer's):

* the planes of all blocks;
* the block index: for each block, its number of ids and the sizes of its four planes, uint32;
* the text index: for each text, its id and its number of token ids, int64;
* the footer, big-endian: numbers of blocks and texts, task, and place in the task, uint32;
  number of ids, uint64; the letters ``IDPL``.

Task and place order the files, so that the order of ids is that of text ids.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from fleetlens.llm.binary_files import read_files, write_files
from fleetlens.llm.tokens import encoder

BLOCK_IDS = 1 << 16
#: A file is closed once it has so many ids.
FILE_IDS = 1 << 23
FOOTER = ">IIIIQ4s"
FOOTER_SIZE = struct.calcsize(FOOTER)
MAGIC = b"IDPL"


def pack(texts: list[tuple[int, bytes]], task: int, place: int) -> bytes:
    """A file of texts, each an id and its token ids as uint32."""
    import zstandard

    packer = zstandard.ZstdCompressor(level=3)
    ids = np.frombuffer(b"".join(x for _, x in texts), "<u4")
    planes, index = [], []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS]
        own = [packer.compress(p.tobytes()) for p in block.view("u1").reshape(-1, 4).T]
        planes += own
        index.append([len(block), *map(len, own)])
    return b"".join([
        *planes,
        np.array(index, "<u4").tobytes(),
        np.array([(i, len(x) // 4) for i, x in texts], "<i8").tobytes(),
        struct.pack(FOOTER, len(index), len(texts), task, place, len(ids), MAGIC),
    ])


def unpack(content: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Task, place, text index and all ids of a file."""
    import zstandard

    n_blocks, n_texts, task, place, n_ids, magic = struct.unpack(FOOTER, content[-FOOTER_SIZE:])
    if magic != MAGIC:
        raise ValueError("not a file of token ids")
    texts_at = len(content) - FOOTER_SIZE - 16 * n_texts
    texts = np.frombuffer(content, "<i8", 2 * n_texts, texts_at).reshape(-1, 2)
    index = np.frombuffer(content, "<u4", 5 * n_blocks, texts_at - 20 * n_blocks).reshape(-1, 5)
    opener, ids, at, to = zstandard.ZstdDecompressor(), np.empty((n_ids, 4), "u1"), 0, 0
    for n, *sizes in index.tolist():
        for plane, size in enumerate(sizes):
            ids[to : to + n, plane] = np.frombuffer(opener.decompress(content[at : at + size]), "u1")
            at += size
        to += n
    return task, place, texts, ids.reshape(-1).view("<u4")


def write_token_files(
    texts: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Encode every text (null: empty), append ``end_id``, and write all in ascending order of ids.

    Rows with equal ids are ordered by text. Rows without an id come first, under the
    smallest 64-bit number.
    """
    rows = texts.select(
        F.coalesce(texts[id_column].cast("long"), F.lit(-(1 << 63))).alias("id"), F.coalesce(texts[text_column], F.lit("")).alias("text")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, place, held, size = TaskContext.get().partitionId(), 0, [], 0
        own, end = encoder(tokenizer), struct.pack("<I", end_id)
        row = lambda: pa.RecordBatch.from_arrays([pa.array([pack(held, task, place)], pa.binary())], ["file"])
        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                held.append((key, own.encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
                if size >= FILE_IDS:
                    yield row()
                    place, held, size = place + 1, [], 0
        if held:
            yield row()

    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    write_files(ordered.mapInArrow(encode, "file binary"), "file", MAGIC, folder)


def read_token_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """For each text: its id, ``file`` (a number that orders files), ``offset`` in it, ``n_tokens`` and ``ids`` as uint32."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                task, place, texts, ids = unpack(content.as_py())
                ends = np.cumsum(texts[:, 1])
                for i in range(0, len(texts), 1000):
                    part, to = texts[i : i + 1000], ends[i : i + 1000]
                    own = [ids[b - n : b].tobytes() for b, n in zip(to.tolist(), part[:, 1].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part[:, 0]), pa.array(np.full(len(part), (task << 32) + place)), pa.array(to - part[:, 1]), pa.array(part[:, 1]), pa.array(own, pa.binary())],
                        [id_column, "file", "offset", "n_tokens", "ids"],
                    )

    return read_files(spark, folder).select("content").mapInArrow(
        decode, f"`{id_column}` long, file long, offset long, n_tokens long, ids binary"
    )


def file_starts(texts: DataFrame) -> DataFrame:
    """``file`` and ``file_start``, the number of ids in all files before it; one row a file.

    ``texts`` has ``file``, ``offset`` and ``n_tokens`` of all texts. Files hold millions of ids
    each, so one task adds up their sizes.
    """
    files = texts.groupBy("file").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("file_start"))
