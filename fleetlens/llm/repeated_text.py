"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in
the same text or another.

Sorting all suffixes would move many times the corpus, so the search is narrowed first,
without loss. Of the hashes of all ``GRAM``-byte strings within a window of ``length``
bytes, the smallest marks the window's anchor. It depends on the window's bytes alone, so
equal windows have equal anchors. Only around anchors that occur twice can anything repeat,
and only there texts are cut out and brought together by anchor. Each task then sorts the
windows around its anchors and compares neighbours.

Equal texts are handled once. Anchors that very many texts share are not brought together
in a task; hashes of their windows are counted by an aggregation instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.components import cut
from fleetlens.llm.word_hashes import smallest, string_hashes

GRAM = 24
#: Windows of a text that are looked at together.
BLOCK = 1 << 20
#: An anchor with more occurrences is handled by aggregation.
COMMON = 20_000
#: Bytes around anchors that a task sorts at once, if no anchor has more.
AT_ONCE = 1 << 22


def _repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows occur again among these, and which are the first of their kind."""
    _, first, number, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(hashes), bool)
    is_first[first] = True
    return count[number] > 1, is_first


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of a text's anchors, and starts of windows that a block of it holds twice.

    Of windows that a block holds twice only the first has an anchor, so that a text that
    repeats one line does not have one in each.
    """
    at, keys, twice = [np.zeros(0, int)], [np.zeros(0, np.uint64)], [np.zeros(0, int)]
    for begin in range(0, len(data) - length + 1, BLOCK):
        part = data[begin : begin + BLOCK + length - 1]
        grams = string_hashes(part, GRAM)
        least = smallest(grams, length - GRAM + 1)
        is_anchor = np.zeros(len(grams), bool)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        candidates = np.flatnonzero(grams <= least.max())
        candidates = candidates[np.isin(grams[candidates], least[starts])]
        own = grams[candidates]
        if len(np.unique(own)) < len(own):
            again, first = _repeats(string_hashes(part, length))
            twice.append(begin + np.flatnonzero(again))
            windows = np.flatnonzero(first)
        else:
            windows = starts
        # A window's anchor is the first gram from its start on with its smallest hash. Pairs of
        # hash and place are searched as one number, with the hash's rank in its stead.
        by_hash = np.lexsort((candidates, own))
        ranks = np.unique(own)
        pairs = np.searchsorted(ranks, own[by_hash]) * len(data) + candidates[by_hash]
        wanted = np.searchsorted(ranks, least[windows]) * len(data) + windows
        is_anchor[candidates[by_hash][np.searchsorted(pairs, wanted)]] = True
        at.append(begin + np.flatnonzero(is_anchor))
        keys.append(grams[is_anchor])
    return tuple(map(np.concatenate, (at, keys, twice)))


def _runs(starts: np.ndarray, length: int) -> np.ndarray:
    """Begin and end of the stretches that windows at these sorted starts cover."""
    if not len(starts):
        return np.zeros((0, 2), int)
    new = np.flatnonzero(np.diff(starts) > length) + 1
    return np.column_stack([starts[np.append(0, new)], starts[np.append(new - 1, len(starts) - 1)] + length])


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, data in zip(batch.column("text_key"), batch.column("data")):
            at, keys, _ = anchors(data.as_py(), length)
            if len(at):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([text.as_py()] * len(at), pa.binary()), pa.array(at), pa.array(keys.view(np.int64))], ["text_key", "at", "anchor"]
                )


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """What the windows around each anchor hold, with its place in the text."""
    names = ["anchor", "common", "text_key", "begin", "part"]
    types = [pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.binary()]
    for batch in batches:
        for text, data, marks in zip(batch.column("text_key"), batch.column("data"), batch.column("marks")):
            text, data, rows = text.as_py(), data.as_py(), []
            for m in marks.as_py():
                begin = max(0, m["at"] - length + GRAM)
                rows.append((m["anchor"], m["common"], text, begin, data[begin : m["at"] + length]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _windows(texts: list[bytes], begins: np.ndarray, parts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, number of text and start in the text of every window in the parts."""
    numbers = {t: i for i, t in enumerate(dict.fromkeys(texts))}
    sizes = np.array([len(p) for p in parts])
    offsets = np.cumsum(sizes) - sizes
    count = np.maximum(0, sizes - length + 1)
    inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    hashes = string_hashes(b"".join(parts), length)[np.repeat(offsets, count) + inside]
    return hashes, np.repeat([numbers[t] for t in texts], count), np.repeat(begins, count) + inside


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches that repeat, from rows sorted by anchor."""

    def found(held: list[tuple]) -> pa.RecordBatch:
        texts = [h[1] for h in held]
        hashes, text, start = _windows(texts, np.array([h[2] for h in held]), [h[3] for h in held], length)
        order = np.lexsort((start, text, hashes))
        hashes, text, start = hashes[order], text[order], start[order]
        new = np.append(True, hashes[1:] != hashes[:-1])
        # one window may lie around two anchors: only another place counts
        moved = np.append(False, (text[1:] != text[:-1]) | (start[1:] != start[:-1])) & ~new
        group = np.cumsum(new) - 1
        again = np.bincount(group, moved)[group] > 0
        text, start = text[again], start[again]
        own = list(dict.fromkeys(texts))
        order = np.lexsort((start, text))
        text, start = text[order], start[order]
        cuts = np.flatnonzero(np.diff(text)) + 1
        rows = [(own[t[0]], *run) for t, s in zip(np.split(text, cuts), np.split(start, cuts)) if len(t) for run in _runs(s, length).tolist()]
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["text_key", "begin", "end"])

    held, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "text_key", "begin", "part"))):
            if size >= AT_ONCE and row[0] != held[-1][0]:
                yield found(held)
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield found(held)


def _common(parts: DataFrame, length: int) -> DataFrame:
    """The same for anchors that very many texts share, by counting hashes of windows."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, begin, part in zip(*(batch.column(c).to_pylist() for c in ("text_key", "begin", "part"))):
                hashes, _, start = _windows([text], np.array([begin]), [part], length)
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array([text] * len(start), pa.binary()), pa.array(start)], ["hash", "text_key", "begin"])

    windows = parts.mapInArrow(hashed, "hash long, text_key binary, begin long")
    place = F.struct("text_key", "begin")
    again = windows.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    return windows.join(again, "hash", "left_semi").select("text_key", "begin", (F.col("begin") + length).alias("end"))


def _clean(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Remove the stretches found and those that repeat within a block of the text."""
    for batch in batches:
        rows = []
        for key, data, copies, runs in zip(*(batch.column(c) for c in ("text_key", "data", "copies", "runs"))):
            data = data.as_py()
            change = np.zeros(len(data) + 1, int)
            if copies.as_py() > 1 and len(data) >= length:
                spans = np.array([[0, len(data)]])
            else:
                given = [[r["begin"], r["end"]] for r in runs.as_py() or ()]
                spans = np.array([*given, *_runs(anchors(data, length)[2], length).tolist()], int).reshape(-1, 2)
            np.add.at(change, spans[:, 0], 1)
            np.add.at(change, spans[:, 1], -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, "u1")[~gone].tobytes()
            n_spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0
            rows.append((key.as_py(), len(data), len(data) - len(kept), n_spans, kept, hashlib.sha256(kept).hexdigest()))
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["text_key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeats(
    texts: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text", common: int = COMMON, with_kept: bool = True
) -> DataFrame:
    """Id, ``n_bytes, n_removed, n_spans, kept_sha256`` and, if asked for, the bytes ``kept`` of every row.

    Texts are taken as UTF-8, null as empty. Strings are judged on the texts as given, not
    on what is left. Repeated rows repeat each other's text.
    """
    data = F.coalesce(texts[text_column], F.lit("")).cast("binary")
    key = F.coalesce(F.unhex(F.md5(data)), F.lit(b""))  # never null, so that both joins read one shuffle of the texts
    rows = texts.select(texts[id_column].alias("id"), key.alias("text_key"), data.alias("data"))
    once = rows.groupBy("text_key").agg(F.any_value("data").alias("data"), F.count("*").alias("copies"))

    marks = cut(rows.select("text_key", "data").mapInArrow(lambda b: _anchor_rows(b, length), "text_key binary, at long, anchor long"))
    place = F.struct("text_key", "at")
    again = marks.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b"), F.count("*").alias("n")).where("a != b")
    again = cut(again.select("anchor", (F.col("n") > common).alias("common")))
    by_text = marks.join(again, "anchor").groupBy("text_key").agg(F.collect_set(F.struct("at", "anchor", "common")).alias("marks"))
    parts = once.join(by_text, "text_key").select("text_key", "data", "copies", "marks").mapInArrow(
        lambda b: _surroundings(b, length), "anchor long, common boolean, text_key binary, begin long, part binary"
    )
    near = parts.where("not common").repartition("anchor").sortWithinPartitions("anchor")
    found = near.mapInArrow(lambda b: _compare(b, length), "text_key binary, begin long, end long")
    if not again.where("common").isEmpty():
        found = found.union(_common(parts.where("common"), length))
    runs = found.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("runs"))
    clean = once.join(runs, "text_key", "left").mapInArrow(
        lambda b: _clean(b, length), "text_key binary, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
    clean = clean if with_kept else clean.drop("kept")
    return rows.select("id", "text_key").join(clean, "text_key").drop("text_key").withColumnRenamed("id", id_column)
