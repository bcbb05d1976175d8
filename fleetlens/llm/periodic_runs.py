"""Periodic runs in texts: stretches of words that repeat themselves several times in a row.

A run is a stretch whose words ``period`` apart are equal, ``exponent`` periods long at least,
that can't be made longer on either side. It is found with the suffix automaton of the words.
The automaton's suffix links make a tree in which the suffixes of the first ``i`` words lie on
one path to the root. Each node has a colour: where its strings last ended. Appending a word
recolours its path, as ``access`` does in a link-cut tree, segment by segment. A segment whose
strings last ended ``d`` words before, and that are at least ``d`` long, shows a square of
period ``d``; with their length the whole repetition that ends here is known.

The automaton is built only over stretches where each three words in a row occur often enough
in the text to lie in a run, which no run leaves. Most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

GRAM = 3
#: Rows whose results are returned together.
AT_ONCE = 256
RUN = "array<struct<start: bigint, length: bigint, period: bigint>>"


class LinkTree:
    """The link tree of a sequence's suffix automaton, with paths that are recoloured in logarithmic time.

    Nodes of one colour that follow each other on a path form a splay tree ordered by depth.
    """

    def __init__(self, words: list[int]) -> None:
        self.length, self.up, self.ends = [0], [-1], []
        follow: list[dict[int, int]] = [{}]
        last = 0
        for word in words:
            new, at = self._node(follow, {}, self.length[last] + 1), last
            while at >= 0 and word not in follow[at]:
                follow[at][word] = new
                at = self.up[at]
            if at >= 0:
                next_ = follow[at][word]
                if self.length[next_] > self.length[at] + 1:
                    clone = self._node(follow, dict(follow[next_]), self.length[at] + 1)
                    self.up[clone], self.up[next_] = self.up[next_], clone
                    while at >= 0 and follow[at].get(word) == next_:
                        follow[at][word] = clone
                        at = self.up[at]
                    next_ = clone
                self.up[new] = next_
            else:
                self.up[new] = 0
            self.ends.append(new)
            last = new
        n = len(self.length)
        self.colour, self.shallower, self.deeper = [-1] * n, [-1] * n, [-1] * n

    def _node(self, follow: list[dict[int, int]], own: dict[int, int], length: int) -> int:
        follow.append(own)
        self.length.append(length)
        self.up.append(-1)
        return len(follow) - 1

    def _is_top(self, node: int) -> bool:
        up = self.up[node]
        return up < 0 or (self.shallower[up] != node and self.deeper[up] != node)

    def _rotate(self, node: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        parent = up[node]
        above = up[parent]
        if above >= 0:
            if shallower[above] == parent:
                shallower[above] = node
            elif deeper[above] == parent:
                deeper[above] = node
        one, other = (shallower, deeper) if shallower[parent] == node else (deeper, shallower)
        moved = one[parent] = other[node]
        if moved >= 0:
            up[moved] = parent
        other[node], up[parent], up[node] = parent, node, above

    def _splay(self, node: int) -> None:
        """Make the node the top of its segment, which keeps its colour."""
        while not self._is_top(node):
            parent = self.up[node]
            if self._is_top(parent):
                self.colour[node] = self.colour[parent]
            else:
                above = self.up[parent]
                if self._is_top(above):
                    self.colour[node] = self.colour[above]
                same = (self.shallower[parent] == node) == (self.shallower[above] == parent)
                self._rotate(parent if same else node)
            self._rotate(node)

    def access(self, end: int) -> Iterator[tuple[int, int]]:
        """Recolour the path of the first ``end + 1`` words; yields former colour and longest string of each segment."""
        below, node = -1, self.ends[end]
        while node >= 0:
            self._splay(node)
            if self.colour[node] >= 0:
                yield self.colour[node], self.length[node]
            rest = self.deeper[node]
            if rest >= 0:
                self.colour[rest] = self.colour[node]
            self.deeper[node] = below
            below, node = node, self.up[node]
        self.colour[below] = end
        self._splay(self.ends[end])


def _runs_of(words: list[int], exponent: int, shortest: int) -> Iterator[tuple[int, int, int]]:
    tree = LinkTree(words)
    for end in range(len(words)):
        for before, length in tree.access(end):
            period = end - before
            total = length + period
            if total >= max(shortest, exponent * period) and (end + 1 == len(words) or words[end + 1] != words[end + 1 - period]):
                yield end + 1 - total, total, period


def _stretches(words: np.ndarray, exponent: int, shortest: int) -> Iterator[tuple[int, int]]:
    """Begin and end of each stretch that may hold runs.

    The strings of three words in a run of period 1 are all equal; with a longer period each comes
    again after every period, but perhaps the last.
    """
    n = int(words.max(initial=0)) + 1
    pairs = np.unique(words[:-1] * n + words[1:], return_inverse=True)[1]
    _, number, count = np.unique(pairs[:-1] * n + words[2:], return_inverse=True, return_counts=True)
    often = count[number] >= min(exponent - 1, max(exponent, shortest) - GRAM + 1)
    edges = np.flatnonzero(np.diff(often, prepend=False, append=False)).reshape(-1, 2)
    for begin, end in edges.tolist():
        if end - begin + GRAM - 1 >= max(shortest, exponent):
            yield begin, end + GRAM - 1


def runs(words: list[bytes], exponent: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``shortest`` words, in order of start and period."""
    if len(words) < max(shortest, GRAM):
        return []
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    own = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = [
        (begin + start, length, period)
        for begin, end in _stretches(own, exponent, shortest)
        for start, length, period in _runs_of(own[begin:end].tolist(), exponent, shortest)
    ]
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, of each run only the first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in found:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return b" ".join(w for w, k in zip(words, kept.tolist()) if k)


def find_runs(texts: DataFrame, exponent: int = 4, shortest: int = 6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, ``runs`` as an array of ``start, length, period`` in words, and the ``collapsed`` text of every row.

    Words are stretches without ASCII white space. Runs are listed by start, then period; they
    may overlap. ``exponent`` is 3 or more, ``shortest`` 4 or more. In the collapsed text, of which every row has one, a word is
    left out that lies in a run after its first period; the others are joined by one blank. A null
    text has no words. Each row stands for itself, whatever its id. A text that is periodic as
    a whole needs about a kilobyte of memory a word.
    """
    if exponent < 3 or shortest < 4:
        raise ValueError("exponent must be at least 3 and shortest at least 4")

    def one(text: bytes) -> tuple[list[dict], bytes]:
        words = text.split()
        found = runs(words, exponent, shortest)
        return [dict(zip(("start", "length", "period"), r)) for r in found], collapsed(words, found)

    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the words of one text at a time are in memory, and the results of a few
        for part in (batch.slice(i, AT_ONCE) for batch in batches for i in range(0, batch.num_rows, AT_ONCE)):
            found, left = zip(*(one(data.as_py()) for data in part.column("data")))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(found, kind), pa.array(left, pa.string())], ["id", "runs", "collapsed"])

    rows = texts.select(texts[id_column].alias("id"), F.coalesce(texts[text_column], F.lit("")).cast("binary").alias("data"))
    of_id = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(compute, f"id {of_id}, runs {RUN}, collapsed string").withColumnRenamed("id", id_column)
