"""Rows that tests of corpus operators share."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, id string, range int, key string, score double"


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts, lang="en"):
    """A document for each text, ids from 1; the other columns have names that operators use themselves."""
    rows = [(i, t, lang, "x", 1, "y", 0.5) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


#: Texts that are not there, are empty, or have odd characters.
ODD = [None, "", " ", "\n\n", "é", "word", "A" * 3000, "x " * 2000, "日本語 text\x85\xa0 end", "<|endoftext|> \x00 ."]
