"""Removal of passages that an earlier document holds word for word.

A word goes if a window of ``length`` words that covers it also starts in a document with a
smaller id. Documents are parsed relative to all earlier ones, after Lempel and Ziv:

1. Every text is cut into phrases by its own content. Of the hashes of all ``GRAM``-word
   strings within a window, the smallest marks the window's anchor; windows in a row with
   the same anchor make up a phrase. Equal passages are thus cut alike wherever they stand.
2. The index holds each different phrase once, with the first document that has it. It lies
   in blocks, one to a partition, and every document is looked up in all of them.
3. A phrase that an earlier document holds whole continues a factor. Where factors end, a
   phrase differs, but an earlier document may still share its anchor. Only there single
   windows are compared, again by the first document that has each.

The factors found are the passages to remove. Phrases and windows meet by aggregation, so
no task gathers all documents that share a passage. Results are exact up to collisions of
64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.components import cut
from fleetlens.llm.word_hashes import range_hashes, smallest, spaced_words

#: Words whose hash may be an anchor; a window must be longer.
GRAM = 12
#: Windows of a text that are looked at together.
BLOCK = 1 << 20


def _word_hashes(data: bytes) -> np.ndarray:
    return range_hashes(np.frombuffer(data, "u1"))(*spaced_words(data))


def phrases(words: np.ndarray, length: int) -> np.ndarray:
    """Anchor, hash of content, first window and number of windows of each phrase, as columns."""
    between, found = range_hashes(words), [np.zeros((0, 4), np.int64)]
    for begin in range(0, len(words) - length + 1, BLOCK):
        at = np.arange(begin, min(begin + BLOCK + length - 1, len(words)) - GRAM + 1)
        grams = between(at, at + GRAM)
        # the smallest hash, and of equal ones the first, as one number: the place is in the lowest bits
        place = np.uint64(2 * BLOCK - 1)
        least = smallest(grams & ~place | (at - begin).astype(np.uint64), length - GRAM + 1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(first[1:], len(least))
        content = between(begin + first, begin + end + length - 1)
        anchors = grams[(least[first] & place).astype(np.int64)]
        found.append(np.column_stack([anchors.view(np.int64), content.view(np.int64), begin + first, end - first]))
    return np.concatenate(found)


def _phrase_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [phrases(_word_hashes(data.as_py()), length) for data in batch.column("data")]
        own = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
        anchor, phrase, first, windows = np.concatenate(found).T
        columns = [pa.array(anchor), pa.array(phrase), pa.array(first.astype(np.int32)), pa.array(windows.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([batch.column("row").take(own), *columns], ["row", "anchor", "phrase", "first", "windows"])


def _window_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Hash and place of each window of the phrases listed."""
    for batch in batches:
        for i in np.flatnonzero(batch.column("places").is_valid()):
            at = np.concatenate([np.arange(p["first"], p["first"] + p["windows"]) for p in batch.column("places")[i].as_py()])
            hashes = range_hashes(_word_hashes(batch.column("data")[i].as_py()))(at, at + length)
            own = batch.column("row").take(pa.array(np.full(len(at), i)))
            yield pa.RecordBatch.from_arrays([own, pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32))], ["row", "window", "first"])


def _without(data: bytes, factors: list[dict], length: int) -> tuple[int, int, int, str, bytes]:
    """Numbers of words, removed words and spans, checksum of the words left, and the text left."""
    begins, ends = spaced_words(data)
    change = np.zeros(len(begins) + 1, int)
    np.add.at(change, [f["first"] for f in factors], 1)
    np.add.at(change, [f["first"] + f["windows"] + length - 1 for f in factors], -1)
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
    text, at = [], 0
    for first, end in edges.reshape(-1, 2).tolist():
        text.append(data[at : begins[first]])
        at = begins[end] if end < len(begins) else ends[-1]
    text = b"".join([*text, data[at:]])
    return len(gone), int(gone.sum()), len(edges) // 2, hashlib.sha256(b" ".join(text.split())).hexdigest(), text


def _clean(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_without(d.as_py(), f.as_py() or [], length) for d, f in zip(batch.column("data"), batch.column("places"))]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
        yield pa.RecordBatch.from_arrays([batch.column("row").field("id"), *columns], ["id", "n_words", "n_removed", "n_spans", "kept_sha256", "text"])


def remove_copies(texts: DataFrame, length: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``n_words, n_removed, n_spans, kept_sha256`` and the remaining ``text`` of every row.

    Words are stretches without ASCII white space. Windows are judged on the texts as given,
    not on what is left. ``kept_sha256`` is that of the remaining words joined by one blank; in
    ``text`` they keep the white space after them. A null text is empty. Rows with the same id don't
    take words from each other; a row without an id stays whole and takes none from others.
    A long text needs about 50 times its size in memory.
    """
    text = F.coalesce(texts[text_column], F.lit(""))
    # nulls are equal within a structure, so every row has a key
    rows = texts.select(F.struct(texts[id_column].alias("id"), F.xxhash64(text).alias("text")).alias("row"), text.cast("binary").alias("data"))
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    own, places = F.col("row.id"), F.struct("first", "windows")

    found = cut(rows.mapInArrow(lambda b: _phrase_rows(b, length), f"{row}, anchor long, phrase long, first int, windows int"))
    shared = found.groupBy("anchor").agg(F.min(own).alias("a"), F.max(own).alias("b"), (F.min("phrase") != F.max("phrase")).alias("differ"))
    # Tables that are read anew, not computed in the join, let Spark split a common anchor over several tasks.
    found = cut(found.join(cut(shared.where("a < b").drop("a", "b")), "anchor"))
    index = cut(found.groupBy("anchor", "phrase").agg(F.min(own).alias("earliest")))
    found = cut(found.join(index, ["anchor", "phrase"]).select("row", "first", "windows", "differ", (F.col("earliest") < own).alias("whole")))

    # The texts are dealt out by the same key both times, so they are shuffled once.
    listed = found.where("differ and whole is not true").groupBy("row").agg(F.collect_set(places).alias("places"))
    windows = rows.join(listed, "row", "left").mapInArrow(lambda b: _window_rows(b, length), f"{row}, window long, first int")
    earliest = windows.groupBy("window").agg(F.min(own).alias("a"), F.max(own).alias("b")).where("a < b").select("window", "a")
    single = windows.join(earliest, "window").where(F.col("a") < own).select("row", "first", F.lit(1).alias("windows"))
    factors = found.where("whole").select("row", "first", "windows").union(single).groupBy("row").agg(F.collect_set(places).alias("places"))

    of_id = rows.schema["row"].dataType["id"].dataType.simpleString()
    result = f"id {of_id}, n_words long, n_removed long, n_spans long, kept_sha256 string, text string"
    clean = rows.join(factors, "row", "left").mapInArrow(lambda b: _clean(b, length), result)
    return clean.withColumnRenamed("id", id_column)
