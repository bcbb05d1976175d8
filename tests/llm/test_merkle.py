"""Merkle manifests: places of leaves, proofs that lead to the root, changes that are found."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from fleetlens.llm import merkle

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, leaf string, root int, tree int, place int"


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def plain_root(rows) -> str:
    trees: dict = {}
    for row in set(rows):
        if row[0] is not None:
            trees.setdefault(row[1], {}).setdefault(row[0], []).append(leaf(row))
    one = lambda leaves: leaves[0] if len(leaves) == 1 else digest(*sorted(leaves))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    return top([top([one(trees[s][i]) for i in sorted(trees[s])]) for s in order])


def odd_rows():
    """Many sources, one with most rows; ids below zero, far apart, missing and used again; repeated rows."""
    rng = random.Random(4)
    rows = [(rng.randint(-70_000, 10**12) if i % 3 else i, rng.choice(["hot", "hot", "hot", "é", "", None, f"s{i % 11}"]), f"text {i}") for i in range(2500)]
    return rows + rows[:40] + [(rows[0][0], rows[0][1], "another text"), (None, "hot", "no id"), (None, None, None), (5, "alone", None)]


def test_root_and_proofs(spark):
    rows = odd_rows()
    found = merkle.verify(frame(spark, rows), merkle.build_manifest(frame(spark, rows), COLUMNS), COLUMNS).collect()
    root = plain_root(rows)
    assert {r.root for r in found if r.doc_id is not None} == {root}
    again = [r for r in found if r.doc_id == rows[0][0] and r.source == rows[0][1]]
    assert sum(r.verified for r in again) >= 2
    assert all(r.verified for r in found if r.doc_id is not None and r not in again and [x[0] for x in set(rows)].count(r.doc_id) == 1)
    assert all((r.root, r.steps, r.verified) == (None, None, False) for r in found if r.doc_id is None)
    assert {r.leaf for r in found} == {leaf(r) for r in rows}


def test_changes_are_found(spark):
    rows = [(i, "ab"[i % 2], f"text {i}") for i in range(30)]
    manifest = merkle.build_manifest(frame(spark, rows), COLUMNS)
    now = [(i, s, t + "." if i == 7 else t) for i, s, t in rows if i != 9]
    found = {r.doc_id: r.verified for r in merkle.verify(frame(spark, now), manifest, COLUMNS).collect()}
    assert found == {i: i not in (7, 9) for i in range(30)}


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(None, "a", "b")]])
def test_very_small_tables(spark, rows):
    found = merkle.build_manifest(frame(spark, rows), COLUMNS).collect()
    assert [r.root for r in found] == [leaf(r) if r[0] else None for r in rows]
