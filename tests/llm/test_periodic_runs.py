"""Runs of repeated words, against a plain comparison at every distance."""

from __future__ import annotations

import random

import pytest

from fleetlens.llm import periodic_runs
from tests.llm.helpers import ODD, documents


def plain(w: list[bytes], exponent: int, shortest: int) -> list[tuple[int, int, int]]:
    found = []
    for p in range(1, len(w) // exponent + 1):
        i = 0
        while i + p < len(w):
            j = i
            while j + p < len(w) and w[j] == w[j + p]:
                j += 1
            length = j - i + p
            smaller = any(all(w[k] == w[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if length >= max(shortest, exponent * p) and not smaller:
                found.append((i, length, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("exponent, shortest", [(4, 6), (3, 4), (5, 9)])
def test_agrees_with_a_plain_search(exponent, shortest):
    rng = random.Random(7)
    for _ in range(800):
        words, letters = [], rng.choice(["a", "ab", "abc", "abcdef"])
        while len(words) < rng.randint(0, 60):
            words += [rng.choice(letters).encode() for _ in range(rng.randint(1, 6))] * rng.randint(1, 7)
        assert periodic_runs.runs(words, exponent, shortest) == plain(words, exponent, shortest)


def test_every_row_has_a_result(spark):
    texts = [*ODD, "a b " * 4 + "a c", "one two\nthree " * 5]
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.find_runs(documents(spark, texts)).collect()}
    own = [(t or "").encode().split() for t in texts]
    assert {i: f[0] for i, f in found.items()} == {i: plain(w, 4, 6) for i, w in enumerate(own, 1)}
    assert found[len(texts) - 1][1] == "a b c" and found[len(texts)][1] == "one two three"
    assert found[1] == ([], "") and found[5] == ([], "é")


def test_a_long_text(spark):
    [row] = periodic_runs.find_runs(documents(spark, ["x " + "a b c d e " * 40_000])).collect()
    assert [tuple(r) for r in row.runs] == [(1, 200_000, 5)] and row.collapsed == "x a b c d e"


def test_no_documents_and_too_small_limits(spark):
    assert periodic_runs.find_runs(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_runs(documents(spark, []), exponent=2)
