"""Documents that hold passages of a benchmark, found by greedy string tiling.

A tile is a run of at least ``words`` words that a document and a benchmark item share.
The longest tile is taken first and its words are marked on both sides; the next is the
longest among unmarked words, and so on. A document is contaminated by an item if the
tiles cover enough of the item's words, in whatever order they stand in the document, so
passages that were reordered or had words changed are found too.

Only items that share a run of ``words`` words with a document are compared. These runs
are looked up by their rolling hashes. The benchmark is the stated set of queries: it is
sent to the tasks in blocks of bounded size, and the documents are read once for each
block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlens.llm.word_hashes import grams, hash_words

#: Characters of benchmark items that are sent to the tasks at once; each may be a word.
BLOCK_CHARS = 1 << 22
#: Pairs of equal runs that are joined to matches at once.
PAIRS = 1 << 21
#: Places in the table that tells most runs of no item apart from the others.
FILTER = 1 << 22


@dataclass(frozen=True)
class Items:
    """A block of benchmark items."""

    names: list[str]
    #: Words of each.
    sizes: np.ndarray
    #: Sorted hashes of all runs, with the number of the item and the place in it.
    runs: np.ndarray
    item: np.ndarray
    place: np.ndarray
    known: np.ndarray


def index_items(names: list[str], texts: list[str], words: int) -> dict[int, Items]:
    """The items by the length of run they are looked up by: ``words``, or all words of a shorter item."""
    own = [h for hashes, counts in hash_words(texts) for h in np.split(hashes, np.cumsum(counts)[:-1])]
    lengths = [min(words, len(h)) for h in own]
    return {
        n: _index([x for x, k in zip(names, lengths) if k == n], [h for h, k in zip(own, lengths) if k == n], n)
        for n in sorted(set(lengths) - {0})
    }


def _index(names: list[str], own: list[np.ndarray], words: int) -> Items:
    each = [grams(h, words) for h in own]
    runs = np.concatenate(each)
    order = np.argsort(runs, kind="stable")
    known = np.zeros(FILTER, bool)
    known[runs % np.uint64(FILTER)] = True
    item = np.repeat(np.arange(len(own)), [len(x) for x in each])
    place = np.concatenate([np.arange(len(x)) for x in each])
    return Items(names, np.array([len(h) for h in own]), runs[order], item[order], place[order], known)


def tile(matches: np.ndarray, words: int, n_item: int) -> tuple[int, int]:
    """Tiles, and words of the item that they cover, from place in text, place in item and length of all matches.

    Of matches of the same part of the item only the first are looked at, as many as earlier
    tiles could stand in the way of, and one more. The others would never be taken.
    """
    order = np.lexsort(matches.T)  # by length, place in item, place in text
    kinds = matches[order, 1:]
    new = np.append(True, (kinds[1:] != kinds[:-1]).any(axis=1))
    number = np.arange(len(kinds)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    in_the_way = n_item + n_item // words * kinds[:, 1]
    found = [(-n, text, item) for text, item, n in matches[order[number <= in_the_way]].tolist()]
    heapify(found)
    marked: set[int] = set()
    covered = np.zeros(n_item, bool)
    tiles = 0
    while found and not covered.all():
        length, text, item = heappop(found)
        free = [i for i in range(-length) if not covered[item + i] and text + i not in marked]
        if len(free) < -length:  # earlier tiles took some of it: what is left comes again in its turn
            gaps = [0, *(i for i in range(1, len(free)) if free[i] != free[i - 1] + 1), len(free)]
            for a, b in zip(gaps, gaps[1:]):
                if b - a >= words:
                    heappush(found, (a - b, text + free[a], item + free[a]))
            continue
        covered[item : item - length] = True
        marked.update(range(text, text - length))
        tiles += 1
    return tiles, int(covered.sum())


def _joined(rows: np.ndarray) -> np.ndarray:
    """Matches that go on from each other become one; text, item, place in text, place in item, length, as columns."""
    rows = rows[np.lexsort((rows[:, 2], rows[:, 2] - rows[:, 3], rows[:, 1], rows[:, 0]))]
    same = (rows[1:, :2] == rows[:-1, :2]).all(axis=1) & (rows[1:, 2:4] == rows[:-1, 2:4] + rows[:-1, 4:]).all(axis=1)
    first = np.flatnonzero(np.append(True, ~same)[: len(rows)])
    return np.column_stack([rows[first, :4], np.add.reduceat(rows[:, 4], first)]) if len(rows) else rows


def shared_runs(texts: list[str], items: Items, words: int) -> Iterator[np.ndarray]:
    """For each text and item that share runs: text, item, place in text, place in item and length of each match.

    In a text that repeats itself each run fits many places of an item. Such pairs are joined
    to matches ``PAIRS`` at a time, so they are never in memory at once.
    """
    done = 0
    for hashes, counts in hash_words(texts):
        ends, runs = np.cumsum(counts), grams(hashes, words)
        at = np.flatnonzero(items.known[runs % np.uint64(FILTER)])
        text = np.searchsorted(ends, at, "right")
        at = at[at + words <= ends[text]] if len(at) else at
        low, high = (np.searchsorted(items.runs, runs[at], side) for side in ("left", "right"))
        at, low, hits = at[high > low], low[high > low], (high - low)[high > low]
        parts = [np.zeros((0, 5), np.int64)]
        for own in np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(hits) // PAIRS)) + 1):
            n = hits[own]
            index = np.arange(n.sum()) + np.repeat(low[own] - np.cumsum(n) + n, n)
            place = np.repeat(at[own], n)
            text = np.searchsorted(ends, place, "right")
            parts.append(_joined(np.column_stack([done + text, items.item[index], place, items.place[index], np.ones(len(index), int)])))
        rows = _joined(np.concatenate(parts))
        if len(rows):
            rows[:, 4] += words - 1
            yield from np.split(rows, np.flatnonzero((np.diff(rows[:, :2], axis=0) != 0).any(axis=1)) + 1)
        done += len(counts)


def _could_cover(matches: np.ndarray, n_item: int) -> int:
    """Words of the item that lie in matches: the most that tiles could cover."""
    change = np.zeros(n_item + 1, int)
    np.add.at(change, matches[:, 3], 1)
    np.add.at(change, matches[:, 3] + matches[:, 4], -1)
    return int((np.cumsum(change) > 0).sum())


def find_contaminated(
    texts: DataFrame, benchmark: DataFrame, words: int = 5, coverage: float = 0.6,
    id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text",
) -> DataFrame:
    """Id, ``item``, ``coverage`` and ``tiles`` for each text and benchmark item it holds.

    Letters' case and all marks between words are ignored. In scripts written without
    blanks, such as Chinese, each character counts as a word. An item with fewer than ``words``
    words is found where all of them stand in a row. Null texts, and items without words, hold nothing.
    Rows that repeat, in texts or benchmark, give repeated results.
    """
    rows = texts.select(texts[id_column].alias("id"), texts[text_column].alias("text")).where("text is not null")
    items = benchmark.select(benchmark[item_column].cast("string"), benchmark[item_text_column]).where(benchmark[item_text_column].isNotNull())
    schema = rows.drop("text").schema.add("item", "string").add("coverage", "double").add("tiles", "integer")
    context = texts.sparkSession.sparkContext

    def search(block: list[tuple[str, str]]) -> DataFrame:
        shared = context.broadcast(index_items(*map(list, zip(*block)), words))

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in batches:
                found = []
                texts = batch.column("text").to_pylist()
                for n, items in own.items():
                    for matches in shared_runs(texts, items, n):
                        text, item = matches[0, :2].tolist()
                        size = int(items.sizes[item])
                        if _could_cover(matches, size) >= coverage * size:
                            tiles, covered = tile(matches[:, 2:], n, size)
                            if covered >= coverage * size:
                                found.append((text, items.names[item], covered / size, tiles))
                if found:
                    at, names, shares, tiles = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(at)), pa.array(names), pa.array(shares), pa.array(tiles, pa.int32())],
                        ["id", "item", "coverage", "tiles"],
                    )

        return rows.mapInArrow(compare, schema)

    found, block, size = [], [], 0
    for item in items.toLocalIterator():
        block.append(tuple(item))
        size += len(item[1])
        if size >= BLOCK_CHARS:
            found.append(search(block))
            block, size = [], 0
    if block or not found:
        found.append(search(block or [("", "")]))
    return reduce(DataFrame.union, found).withColumnRenamed("id", id_column)
