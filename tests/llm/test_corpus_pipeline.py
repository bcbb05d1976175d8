"""Every stage of the corpus pipeline on odd documents, with columns named as operators name their own."""

from __future__ import annotations

import pytest

import corpus_pipeline
from fleetlens.session import new_run_dir
from tests.llm.helpers import ODD, words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, lang_pred int, _text string, _spans int, id int, document int"
ITEM = words(30, 77)
GOOD = words(200, 1)


def write_tables(spark, texts) -> str:
    folder = new_run_dir(spark, "test_pipeline")
    rows = [(i, t, ("en", None)[i % 5 == 0], "s", None if t is None else len(t), "x", 1, "y", 2, 3, 4) for i, t in enumerate(texts, 1)]
    rows += rows[-1:] if rows else []
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage(spark, name, stage):
    # The address is made up for the test.
    texts = [*ODD, GOOD, GOOD, f"{words(80, 2)} {ITEM} {words(80, 3)}", f"{words(90, 4)} someone@example.org {words(9, 5)}", words(60_000, 6)]
    folder = write_tables(spark, texts)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, documents, folder)
    rows = found.collect()
    ids = {r.doc_id for r in rows}
    first = len(ODD) + 1  # of the good text, which the next document repeats
    assert {first, first + 3, first + 4} <= ids
    if name != "packing":
        assert found.columns == documents.columns
        assert all((r.score, r.lang_pred, r["_text"], r["_spans"], r.id, r.document) == ("x", 1, "y", 2, 3, 4) for r in rows)
    if name == "language":
        assert not ids & {1, 2, 3, 4} and {r.lang for r in rows} == {"en"}
    if name == "near_duplicates":
        assert first + 1 not in ids
    if name == "decontamination":
        assert first + 2 not in ids and 1 in ids
    if name == "personal_data":
        assert len(rows) == documents.count() and not any("@example" in (r.text or "") for r in rows)


def test_whole_pipeline_without_documents(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [])).count() == 0
