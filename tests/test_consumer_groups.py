"""Consumer groups read every record once, whatever the order of offsets and however files overlap."""

from __future__ import annotations

from fleetlens.plans import streams
from fleetlens.session import new_run_dir
from tests.helpers import MESSAGE_DDL, message_rows

TOPICS = ["a", "b"]


def _add(spark, folder, rows):
    frame = spark.createDataFrame(message_rows(rows), MESSAGE_DDL)
    frame.coalesce(1).write.mode("append").parquet(f"{folder}/messages.parquet")


def _read(spark, folder, out, group):
    found = streams.source_topics(spark, folder, out, TOPICS, group).collect()
    return sorted((r.topic, r.offset) for r in found)


def test_groups_read_independently_and_resume(spark):
    out = new_run_dir(spark, "test_groups")
    folder = f"{out}/tables"
    first = [("a", 0, "1", 5), ("a", 1, None, 40_000), ("b", 2, "x", 5), ("other", 3, "1", 1)]
    _add(spark, folder, first)
    assert _read(spark, folder, out, "one") == [("a", 5), ("a", 40_000), ("b", 5)]
    # Lower offsets arrive later, and an overlapping export repeats records.
    _add(spark, folder, [("a", 4, "2", 4), ("a", 5, "2", 6), ("b", 6, "x", 13), *first, ("a", 7, "2", 39_999)])
    want = [("a", 4), ("a", 5), ("a", 6), ("a", 39_999), ("a", 40_000), ("b", 5), ("b", 13)]
    assert _read(spark, folder, out, "two") == want
    assert _read(spark, folder, out, "one") == want
    assert _read(spark, folder, out, "one") == want


def test_batches_are_not_kept_in_memory(spark, sf0001, monkeypatch):
    def persist(*_):
        raise AssertionError("a batch may be larger than memory")

    monkeypatch.setattr(type(spark.range(0)), "persist", persist)
    assert streams.source_topic_pattern(spark, sf0001).count() > 0


def test_topics_that_do_not_exist(spark, sf0001):
    assert streams.source_topics(spark, sf0001, topics=["none"]).count() == 0
