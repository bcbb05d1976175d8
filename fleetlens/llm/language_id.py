"""Language identification: multinomial naive Bayes over hashed character n-grams.

Letters count, in lower case; all else is a gap between words. The model holds
log-probabilities of the buckets that each language was seen to use, and one for all its
others. It is broadcast, and each task scores its texts in blocks with numpy, one
language after the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Buckets that n-grams are hashed to; bucket 0 stands for none.
BUCKETS = 1 << 16
#: Texts of each language that the model is learned from, about; chosen by hash.
TEXTS_PER_LANGUAGE = 3_000
#: Languages whose n-grams a task counts at once.
LANGUAGES = 200
#: Scores, of texts by languages, that are held at once.
SCORES = 1 << 22
#: Characters that are scored at once.
BLOCK = 1 << 20
#: Given where a text has no letter.
UNKNOWN = "und"


@dataclass(frozen=True)
class Model:
    languages: list[str]
    log_prior: np.ndarray
    #: Where the buckets of each language start and the last one's end.
    starts: np.ndarray
    buckets: np.ndarray
    log_probability: np.ndarray
    #: Log-probability of each other bucket, by language.
    unseen: np.ndarray

    def weights(self, language: int) -> np.ndarray:
        """Log-probabilities of all buckets."""
        own = slice(self.starts[language], self.starts[language + 1])
        weights = np.full(BUCKETS, self.unseen[language])
        weights[self.buckets[own]] = self.log_probability[own]
        weights[0] = 0
        return weights


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _blocks(texts: list[str]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """Numbers of texts, where they start, and their characters with gaps as 0; long texts come in parts."""
    numbers, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text)), BLOCK):
            # two characters more, so that no n-gram is lost; the last n-grams of a text meet gaps
            part = text[start : start + BLOCK + 2 * (start + BLOCK < len(text))].lower() + "  "
            numbers.append(i)
            parts.append(part)
            size += len(part)
            if size >= BLOCK:
                yield numbers, *_codes(parts)
                numbers, parts, size = [], [], 0
    if parts:
        yield numbers, *_codes(parts)


def _codes(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return starts, np.where(_letters()[codes], codes, np.uint32(0))


def _buckets(codes: np.ndarray) -> Iterator[np.ndarray]:
    """For n of 1, 2 and 3: the bucket of the n-gram at each character, 0 where it starts in a gap."""
    padded = np.append(codes, np.zeros(2, np.uint32))
    mixed = np.zeros(len(codes), np.uint32)
    for n in range(3):
        mixed = (mixed + padded[n : n + len(codes)] + np.uint32(n + 1)) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
        yield np.where(codes > 0, mixed % np.uint32(BUCKETS - 1) + np.uint32(1), np.uint32(0))


def learn(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> Model:
    """Learn every language that occurs with a text, from at most about ``TEXTS_PER_LANGUAGE`` texts of each."""
    rows = labelled.select(
        labelled[lang_column].alias("lang"), labelled[text_column].alias("text"), labelled[id_column].alias("id")
    ).where("lang is not null and text is not null")
    seen = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(seen)
    if not languages:
        return Model([], *[np.zeros(0)] * 5)
    shares = labelled.sparkSession.createDataFrame(
        [(i, x, min(1.0, TEXTS_PER_LANGUAGE / seen[x])) for i, x in enumerate(languages)], "language int, lang string, share double"
    )
    chosen = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.col("share") * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for language, own in counts.items():
                bucket = np.flatnonzero(own[1:]) + 1
                columns = [np.full(len(bucket), language, np.int32), bucket.astype(np.int32), own[bucket]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["language", "bucket", "n"])
            counts.clear()

        for batch in batches:
            texts: dict[int, list[str]] = {}
            for language, text in zip(batch.column("language").to_pylist(), batch.column("text").to_pylist()):
                texts.setdefault(language, []).append(text)
            for language, own in texts.items():
                if language not in counts and len(counts) == LANGUAGES:
                    yield from counted()
                total = counts.setdefault(language, np.zeros(BUCKETS, np.int64))
                for _, _, codes in _blocks(own):
                    for buckets in _buckets(codes):
                        total += np.bincount(buckets, minlength=BUCKETS)
        yield from counted()

    found = chosen.select("language", "text").mapInArrow(count, "language int, bucket int, n long")
    total = found.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    language, bucket, n = (total[c].to_numpy() for c in ("language", "bucket", "n"))
    order = np.argsort(language, kind="stable")
    language, bucket, n = language[order], bucket[order].astype(np.uint16), n[order]
    # half an n-gram more in each bucket
    size = np.bincount(language, n, len(languages)) + 0.5 * (BUCKETS - 1)
    prior = np.array([seen[x] for x in languages], float)
    return Model(
        languages, np.log(prior / prior.sum()), np.searchsorted(language, np.arange(len(languages) + 1)), bucket,
        np.log((n + 0.5) / size[language]).astype(np.float32), np.log(0.5 / size).astype(np.float32),
    )


def _predict(texts: list[str], model: Model) -> tuple[list[str], np.ndarray]:
    scores = np.tile(model.log_prior, (len(texts), 1))
    letters = np.zeros(len(texts), np.int64)
    for numbers, starts, codes in _blocks(texts):
        np.add.at(letters, numbers, np.add.reduceat(codes > 0, starts, dtype=np.int64))
        grams = list(_buckets(codes))
        for k in range(len(model.languages)):
            weights = model.weights(k)
            for buckets in grams:
                np.add.at(scores[:, k], numbers, np.add.reduceat(weights[buckets], starts, dtype=np.float64))
    if not model.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = scores.argmax(axis=1)
    sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    known = letters > 0
    return [model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, sure, 0.0)


def identify(texts: DataFrame, model: Model, keep: list[Column], text_column: str = "text") -> DataFrame:
    """The columns ``keep``, then ``lang_pred`` and ``score``, its probability under the model.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the
    model was learned from nothing. Of equally likely languages the first by name is given.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    rows = texts.select(*keep, texts[text_column].alias("_text"))
    kept = rows.columns[:-1]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_at_once = max(1, SCORES // max(1, len(shared.value.languages)))
        for batch in (b.slice(i, rows_at_once) for b in batches for i in range(0, b.num_rows, rows_at_once)):
            languages, scores = _predict([x or "" for x in batch.column(len(kept)).to_pylist()], shared.value)
            columns = [batch.column(i) for i in range(len(kept))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(languages, pa.string()), pa.array(scores)], [*kept, "lang_pred", "score"])

    schema = rows.drop("_text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(score, schema)
