"""Throttled emission: emit a row when it is more than ``gap`` after the last
emission of its key; the key's first row only sets the anchor time.

This is a recurrence — each decision depends on the previous emission — so a
plain window function cannot express it, and a single ordered pass per key
would put a busy key into one task. It is computed exactly in three steps
over time chunks of each key:

1. For every ``(key, chunk)``, in a pandas function on executors, summarise
   how the chunk maps an incoming anchor time to an outgoing one. The
   incoming anchor lies before the chunk, so only the rows in the first
   ``gap`` of the chunk can be the first emission. Chains from neighbouring
   rows soon meet, so the summary needs only the few times where the outgoing
   anchor changes.
2. Per key, fold the small summaries in chunk order to find each chunk's
   incoming anchor. This touches one row per chunk, not per reading.
3. For every ``(key, chunk)``, walk the chain from its anchor and return the
   emitted rows.

Steps 1 and 3 run on the same ``(key, chunk)`` partitioning of the same
plan, so the rows are shuffled once; step 2 shuffles only the summaries.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


# The outgoing anchor of a key's first chunk, and for later chunks the outgoing
# anchors (null: the incoming one stays) with the times between them.
_SUMMARY = T.StructType([
    T.StructField("_first_exit", T.LongType()),
    T.StructField("_bounds", T.ArrayType(T.LongType())),
    T.StructField("_exits", T.ArrayType(T.LongType())),
])


def _sorted_times(pdf: pd.DataFrame, order: Sequence[str]) -> tuple[pd.DataFrame, np.ndarray]:
    pdf = pdf.sort_values(list(order), kind="mergesort").reset_index(drop=True)
    return pdf, pdf["_ms"].to_numpy(dtype=np.int64)


def _chain_ends(times: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Next emission after each row, and the last time of the chain from it."""
    n = len(times)
    nxt = np.searchsorted(times, times + gap, side="right")
    hop = np.where(nxt < n, nxt, np.arange(n))
    # Pointer doubling: after k rounds each entry has jumped 2**k emissions.
    for _ in range(max(1, int(np.ceil(np.log2(max(n, 2)))) + 1)):
        hop = hop[hop]
    return nxt, times[hop]


def _summary_fn(keys: Sequence[str], order: Sequence[str], gap: int):
    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, t = _sorted_times(pdf, order)
        n = len(t)
        _, ends = _chain_ends(t, gap)
        first = int(np.searchsorted(t, t[0] + gap, side="right"))
        bounds = np.unique(t[t < int(pdf["_chunk"].iloc[0]) + gap])
        starts = np.append(0, np.searchsorted(t, bounds, side="right"))
        exits = [int(ends[s]) if s < n else None for s in starts]
        kept = [i for i in range(1, len(exits)) if exits[i] != exits[i - 1]]
        row = {k: [pdf[k].iloc[0]] for k in [*keys, "_chunk"]}
        row.update({"_first_exit": [int(ends[first]) if first < n else int(t[0])],
                    "_bounds": [[int(bounds[i - 1]) for i in kept]],
                    "_exits": [[exits[i] for i in [0, *kept]]]})
        return pd.DataFrame(row)
    return summarise


def _fold_fn(keys: Sequence[str], gap: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_chunk", kind="mergesort").reset_index(drop=True)
        anchor, anchors = None, []
        for first_exit, bounds, exits in zip(pdf["_first_exit"], pdf["_bounds"], pdf["_exits"]):
            anchors.append(anchor)
            if anchor is None:
                anchor = int(first_exit)
            else:
                leaving = list(exits)[bisect_right(bounds, anchor + gap)]
                anchor = anchor if pd.isna(leaving) else int(leaving)
        return pdf[[*keys, "_chunk"]].assign(_anchor=pd.array(anchors, dtype="Int64"))
    return fold


def _emit_fn(order: Sequence[str], gap: int, columns: Sequence[str]):
    def emit(pdf: pd.DataFrame, anchor_pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty or anchor_pdf.empty:
            return pdf.iloc[0:0][list(columns)]
        pdf, t = _sorted_times(pdf, order)
        anchor = anchor_pdf["_anchor"].iloc[0]
        nxt, _ = _chain_ends(t, gap)
        chosen = []
        i, n = int(np.searchsorted(t, (t[0] if pd.isna(anchor) else int(anchor)) + gap, side="right")), len(t)
        while i < n:
            chosen.append(i)
            i = int(nxt[i])
        return pdf.iloc[chosen][list(columns)]
    return emit


def throttle(rows: DataFrame, keys: Sequence[str], order: Sequence[str], gap_ms: int) -> DataFrame:
    """Rows emitted by the throttle, per key.

    ``rows`` must carry ``_ms`` (epoch milliseconds of event time) and
    ``_chunk`` (the start of the row's time chunk; chunks are at least
    ``gap_ms`` long); ``order`` is the full ordering within a key and starts
    with ``_ms``. Rows with equal time and order columns must not occur.
    Output has the columns of ``rows``.
    """
    group = [*keys, "_chunk"]
    key_fields = [rows.schema[c] for c in group]
    summary_schema = T.StructType(key_fields + list(_SUMMARY.fields))
    # Both passes read the same plan of ``rows``, so its shuffle is reused.
    summaries = (rows.groupBy(*group)
                 .applyInPandas(_summary_fn(keys, order, gap_ms), summary_schema))
    anchor_schema = T.StructType(key_fields + [T.StructField("_anchor", T.LongType())])
    anchors = summaries.groupBy(*keys).applyInPandas(_fold_fn(keys, gap_ms), anchor_schema)
    # Co-grouping keeps the rows on their (key, chunk) partitioning; only the
    # small table of anchors is shuffled to meet them.
    return (rows.groupBy(*group).cogroup(anchors.groupBy(*group))
            .applyInPandas(_emit_fn(order, gap_ms, rows.columns), rows.schema))
