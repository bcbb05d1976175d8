"""Removal of passages that earlier documents hold, against a plain search of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from fleetlens.llm import copied_passages, queries
from tests.llm.helpers import ODD, SCHEMA, documents, words

LENGTH = 20


def plain(rows: list[tuple[int | None, str | None]], length: int) -> list[tuple]:
    """Id, numbers of words and of removed words, and checksum of each row, from a table of all windows."""
    own = [(i, (t or "").encode().split()) for i, t in rows]
    earliest: dict[tuple, int] = {}
    for i, w in own:
        for a in range(len(w) - length + 1):
            key = tuple(w[a : a + length])
            if i is not None:
                earliest[key] = min(i, earliest.get(key, i))
    found = []
    for i, w in own:
        gone = [False] * len(w)
        for a in range(len(w) - length + 1):
            if i is not None and earliest[tuple(w[a : a + length])] < i:
                gone[a : a + length] = [True] * length
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        found.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=repr)


def checked(frame, length: int) -> list[tuple]:
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in frame.collect()), key=repr)


def test_agrees_with_a_plain_search(spark):
    rng = random.Random(3)
    passages = [words(rng.randint(15, 60), i) for i in range(8)]
    texts = [*ODD, "same " * 90, "same " * 70]
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.6 else words(rng.randint(1, 40), 100 + i) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(parts))
    texts += texts[20:30]
    frame = documents(spark, texts)
    found = copied_passages.remove_copies(frame, LENGTH)
    assert checked(found, LENGTH) == plain(list(enumerate(texts, 1)), LENGTH)


def test_text_left_keeps_its_form(spark):
    common = words(30, 1)
    frame = documents(spark, [f"{common} a", f"Title\n\nfirst  part\n{common}\nlast part\n", "\n untouched\t text \n"])
    left = {r.doc_id: r.text for r in copied_passages.remove_copies(frame, LENGTH).collect()}
    assert left == {1: f"{common} a", 2: "Title\n\nfirst  part\nlast part\n", 3: "\n untouched\t text \n"}


def test_rows_without_an_id_or_with_the_same_one(spark):
    common = words(40, 2)
    rows = [(None, common), (None, common), (4, common), (4, common), (4, f"x {common}"), (7, f"{common} y")]
    frame = spark.createDataFrame([(i, t, None, None, None, None, None) for i, t in rows], SCHEMA)
    assert checked(copied_passages.remove_copies(frame, LENGTH), LENGTH) == plain(rows, LENGTH)


def test_texts_longer_than_a_block(spark, monkeypatch):
    rng = random.Random(5)
    passage = words(90, 5)
    texts = [" ".join([words(rng.randint(1, 300), i), passage, words(200, 50 + i)]) for i in range(6)]
    cut = [copied_passages.phrases(copied_passages._word_hashes(t.encode()), LENGTH) for t in texts]
    monkeypatch.setattr(copied_passages, "BLOCK", 64)
    for text, whole in zip(texts, cut):
        parts = copied_passages.phrases(copied_passages._word_hashes(text.encode()), LENGTH)
        by_window = lambda rows: [anchor for anchor, _, _, n in rows.tolist() for _ in range(n)]
        assert by_window(parts) == by_window(whole)


def test_no_documents(spark):
    assert copied_passages.remove_copies(documents(spark, []), LENGTH).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_given_documents(spark, data_dir, odd_dir, name):
    folder = odd_dir if name == "odd" else f"{data_dir}/{name}"
    rows = [tuple(r) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]
    assert checked(queries.uncopied_documents(spark, folder), 50) == plain(rows, 50)
