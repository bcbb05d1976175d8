"""Texts packed into training sequences of fixed length, in their order.

All token ids of a task's texts form one line, which is cut into windows of at most
``length`` ids. Dynamic programming picks the cuts: a window costs the padding it needs,
and a cut costs nothing between texts, a little behind a sentence and more elsewhere. The
best start of a window that ends at a given place is the smallest of a sliding range,
which a monotone queue keeps at hand, so time is in proportion to the places.

Windows whose length is a power of two need no padding.
"""

from __future__ import annotations

import json
import struct
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.tokens import encoder

#: Costs in ids of padding: each window, and a cut behind a sentence or within one.
WINDOW, SENTENCE, ANYWHERE = 64, 8, 48
#: Sentences longer than this may be cut after each so many ids.
LONGEST = 512
#: Windows that are cut at once.
STRETCH = 64

FIELDS = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def padding(size: int, length: int) -> int:
    return 0 if size & (size - 1) == 0 else length - size


def cut(text_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> list[int]:
    """The ends of windows over ids up to the last text's end, at the least cost."""
    total = int(text_ends[-1])
    cost = np.full(total + 1, -1)
    cost[0], cost[sentence_ends], cost[text_ends] = 0, SENTENCE, 0
    known = np.flatnonzero(cost >= 0)
    step = min(LONGEST, length)
    for i in np.flatnonzero(np.diff(known) > step).tolist():
        cost[known[i] + step : known[i + 1] : step] = ANYWHERE
    places = np.flatnonzero(cost >= 0)[1:]
    shorter = [1 << b for b in range(8, length.bit_length()) if 1 << b < length]
    # few places have another one exactly a power of two before them
    unpadded = np.zeros(len(places), bool)
    for size in shorter:
        unpadded |= (places >= size) & (cost[np.maximum(places - size, 0)] >= 0)
    best, start = {0: 0}, {}
    queue = deque([(0, 0)])  # value and place; values rise
    for at, price, has_shorter in zip(places.tolist(), (cost[places] + WINDOW).tolist(), unpadded.tolist()):
        while queue[0][1] < at - length:
            queue.popleft()
        value, begin = queue[0]
        value += length - at
        if has_shorter:
            for size in shorter:
                if (other := best.get(at - size, value)) < value:
                    value, begin = other, at - size
        value += price
        best[at], start[at] = value, begin
        value += at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at))
    ends = [total]
    while start[ends[-1]]:
        ends.append(start[ends[-1]])
    return ends[::-1]


def last_cut(size: int, length: int) -> list[int]:
    """Ends of the windows for what is left at a task's end: one, or powers of two if that costs less."""
    if ANYWHERE * (size.bit_count() - 1) >= padding(size, length):
        return [size]
    return np.cumsum([1 << b for b in reversed(range(size.bit_length())) if size >> b & 1]).tolist()


def pack_texts(
    texts: DataFrame, tokenizer: str, length: int, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """A row for each piece of a text: where it lies in the text and in its sequence, and its ids.

    ``start`` and ``length`` are in ids of the text, ``doc_tokens`` counts all of them with
    the final ``end_id``, and ``offset`` is the piece's place in ``sequence_id``. ``ids``
    are unsigned 32-bit numbers, little-endian. A null text counts as empty and has only
    the end id. Rows that repeat are packed each.
    """
    rows = texts.select(texts[id_column].alias("id"), F.coalesce(texts[text_column], F.lit("")).alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        own, end = encoder(tokenizer), struct.pack("<I", end_id)
        vocabulary = json.loads(own.tokenizer.to_str())["model"]["vocab"]
        stops = np.zeros(max(*vocabulary.values(), end_id) + 1000, bool)
        stops[[i for t, i in vocabulary.items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")]] = True
        sequence = TaskContext.get().partitionId() << 32
        held, size = [], 0  # pieces: id, place in the text, ids, number of ids of the text

        def packed(is_last: bool) -> pa.RecordBatch:
            nonlocal held, size, sequence
            ends = np.cumsum([len(p[2]) for p in held])
            line = np.concatenate([p[2] for p in held])
            windows = cut(ends, np.flatnonzero(stops[line]) + 1, length)
            begin = windows[-2] if len(windows) > 1 else 0
            windows = windows[:-1] + [begin + x for x in last_cut(size - begin, length)] if is_last else windows[:-1]
            out, left = [], []
            at, number, window_start = 0, 0, 0
            for key, place, ids, n_text in held:
                done = 0
                while done < len(ids) and number < len(windows):
                    take = min(len(ids) - done, windows[number] - at)
                    out.append((key, place + done, take, ids[done : done + take].tobytes(), n_text, sequence + number, at - window_start))
                    at, done = at + take, done + take
                    if at == windows[number]:
                        number, window_start = number + 1, at
                if done < len(ids):
                    left.append((key, place + done, ids[done:], n_text))
            held, size, sequence = left, sum(len(p[2]) for p in left), sequence + len(windows)
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            return pa.RecordBatch.from_arrays(columns, names)

        names = ["id", *(f.split()[0] for f in FIELDS.split(", "))]
        types = None
        for batch in batches:
            types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = np.frombuffer(own.encode(text.as_py()) + end, "<u4")
                held.append((key, 0, ids, len(ids)))
                size += len(ids)
                if size >= STRETCH * length:
                    yield packed(False)
        if held:
            yield packed(True)

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"id {kind}, {FIELDS}").withColumnRenamed("id", id_column)
