"""Streaming forms: watermarked windows and ordered state across micro-batches."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from fleetlens.schemas import MESSAGES
from fleetlens.session import new_run_dir
from fleetlens.sources.replay import read_replay
from fleetlens.streaming import ordered
from fleetlens.streaming.windows import watermarked_stats
from fleetlens.operators import ingest

EPOCH = dt.datetime(1970, 1, 1)


def _write_batch(spark, folder, name, rows):
    # One file per batch, so each run below is exactly one micro-batch.
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{folder}/{name}")


def _msg(topic, seconds, value, offset):
    return (topic, dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds),
            str(value).encode(), 0, offset)


def _run(stream, out, name):
    q = (stream.writeStream.format("parquet").option("path", f"{out}/{name}")
         .option("checkpointLocation", f"{out}/ck-{name}").trigger(availableNow=True).start())
    q.awaitTermination()


def test_watermark_closes_windows_once(spark):
    out = new_run_dir(spark, "test_watermark")
    topic = "lab7-sensors-d1-SCD41-co2"
    feed = f"{out}/feed"
    _write_batch(spark, feed, "b1", [_msg(topic, s, 1, i) for i, s in enumerate([100, 115, 130])])

    def start():
        readings = ingest.payload_readings(read_replay(spark, f"{feed}/*", MESSAGES))
        stats = watermarked_stats(readings, ["sensor", "metric"], "30 seconds", "10 seconds")
        _run(stats, out, "stats")

    start()
    _write_batch(spark, feed, "b2", [_msg(topic, s, 1, 10 + i) for i, s in enumerate([125, 50, 200])])
    start()
    # A window is emitted in the batch after the watermark passes its end; a
    # final sentinel batch closes the windows the second batch made due.
    _write_batch(spark, feed, "b3", [_msg(topic, 1000, 1, 99)])
    start()
    got = spark.read.parquet(f"{out}/stats").collect()
    base = dt.datetime(2026, 5, 4)
    ends = sorted(((r.window_end - base).seconds, r.n) for r in got)
    # 125 misses the closed window ending at 130 but counts in 140 and 150;
    # 50 is dropped; the windows of 200 close once the sentinel arrives.
    assert ends == [(110, 1), (120, 2), (130, 2), (140, 3), (150, 2), (160, 1), (210, 1),
                    (220, 1), (230, 1)]


def test_ordered_state_survives_restarts(spark):
    out = new_run_dir(spark, "test_ordered")
    topic = "lab7-sensors-d1-SCD41-co2"
    feed = f"{out}/feed"
    values = [650, 700, 701, 900, 700, 800]
    rows = [_msg(topic, 10 * i, v, i) for i, v in enumerate(values)]

    def start():
        readings = ingest.payload_readings(read_replay(spark, f"{feed}/*", MESSAGES))
        _run(ordered.flag_changes_stream(readings, delay="0 seconds"), out, "changes")

    _write_batch(spark, feed, "b1", rows[:3])
    start()
    _write_batch(spark, feed, "b2", rows[3:] + [_msg(topic, 1000, 1, 99)])
    start()
    _write_batch(spark, feed, "b3", [_msg(topic, 5000, 1, 100)])
    start()
    got = sorted((r.offset, r.flag) for r in spark.read.parquet(f"{out}/changes").collect())
    assert got == [(0, "no"), (2, "yes"), (4, "no"), (5, "yes"), (99, "no")]


def test_stream_equals_batch_on_an_ordered_feed(spark):
    from fleetlens.operators import sequences
    from fleetlens.plans import queries

    out = new_run_dir(spark, "test_parity")
    feed = f"{out}/feed"
    # Two devices, readings every 7 s with repeated times, across an hour boundary.
    rows = []
    for i in range(120):
        second = 3600 - 400 + 7 * (i // 2)
        for device in ("d1", "d2"):
            metric = "proximity" if i % 3 else "co2"
            sensor = "RPR0521RS" if metric == "proximity" else "SCD41"
            rows.append((f"lab7-sensors-{device}-{sensor}-{metric}", second, (i * 37) % 11, len(rows)))
    msgs = [_msg(t, s, v, o) for t, s, v, o in rows]
    for k in range(4):
        _write_batch(spark, feed, f"b{k}", msgs[k * 60:(k + 1) * 60])

    readings = lambda: ingest.payload_readings(read_replay(spark, f"{feed}/*", MESSAGES))
    for name, op in (("trail", ordered.trailing_mean_stream), ("pairs", ordered.adjacent_hits_stream)):
        _run(op(readings(), delay="0 seconds"), out, name)
    _write_batch(spark, feed, "b9", [_msg("lab7-sensors-d1-SCD41-co2", 99999, 1, 9999),
                                     _msg("lab7-sensors-d2-SCD41-co2", 99999, 1, 9998)])
    for name, op in (("trail", ordered.trailing_mean_stream), ("pairs", ordered.adjacent_hits_stream)):
        _run(op(readings(), delay="0 seconds"), out, name)

    batch_readings = ingest.payload_readings(spark.read.schema(MESSAGES).parquet(f"{feed}/b[0-3]"))
    want = {(r.offset, r.n, round(r.mean, 9)) for r in sequences.trailing_mean(batch_readings).collect()}
    got = {(r.offset, r.n, round(r.mean, 9)) for r in spark.read.parquet(f"{out}/trail").collect()}
    assert got == want
    want_pairs = {r.first_offset for r in queries._proximity_matches(batch_readings).collect()}
    got_pairs = {r.first_offset for r in spark.read.parquet(f"{out}/pairs").collect()}
    assert got_pairs == want_pairs and want_pairs


def test_repeated_lines_count_once_and_late_ones_are_dropped(spark):
    from fleetlens.plans import streams

    out = new_run_dir(spark, "test_late")
    start = 1_777_852_800_000
    line = lambda n, s: (f"lab7-sensors-d1-SCD41-co2,{start + 1000 * s},500", "relay.log", n)
    # Windows that a file's time passes are closed with the next file and gone with the one after.
    for rows in ([line(1, 5), line(1, 5)], [line(2, 100)], [line(3, 101)], [line(4, 6), line(5, 200)]):
        spark.createDataFrame(rows, "line string, source string, line_no long").coalesce(1) \
            .write.mode("append").parquet(f"{out}/lines.parquet")
    got = streams.late_data_drop(spark, out, f"{out}/job").collect()
    early = [(r.n_all, r.n_counted, r.n_dropped) for r in got if r.window_end.timestamp() * 1000 < start + 50_000]
    assert early and all(r == (2, 1, 1) for r in early)
    assert all(r.n_dropped >= 0 for r in got)


def test_late_lines_are_dropped_however_the_table_is_split(spark):
    from fleetlens.plans import streams

    start = 1_777_852_800_000
    seconds = {"a.log": [5, 100, 6, 95, 200], "b.log": [7, 300]}
    rows = [(f"lab7-sensors-d1-SCD41-co2,{start + 1000 * s},500", source, n)
            for source, own in seconds.items() for n, s in enumerate(own, 1)]
    want = {}
    for source, own in seconds.items():
        for n, s in enumerate(own):
            for end in range(s - s % 10 + 10, s - s % 10 + 40, 10):
                if end <= 300:
                    total = want.setdefault(end, [0, 0])
                    total[0] += 1
                    total[1] += end > max(own[:n], default=0)
    for files in (1, 4):
        out = new_run_dir(spark, "test_late_split")
        spark.createDataFrame(rows[::-1], "line string, source string, line_no long").repartition(files) \
            .write.parquet(f"{out}/lines.parquet")
        got = streams.late_data_drop(spark, out).collect()
        assert {int(r.window_end.timestamp()) - start // 1000: [r.n_all, r.n_counted] for r in got} == want
        assert sum(r.n_dropped for r in got) == 4


def test_streamed_mean_is_exact_once_a_huge_value_has_left():
    rows = [ordered.Reading(t, "t", 0, t, "d1", "s", "m", v) for t, v in [(0, 1e300), (5, 20.12), (14, 20.13)]]
    want = [(1, 1e300), (2, 5e299), (2, 20.125)]
    operator = ordered.TrailingMean(10)
    assert [r[-2:] for r in operator.release(rows, None)[0]] == want
    memory, got = None, []
    for row in rows:  # what is kept between calls makes no difference
        found, memory = operator.release([row], memory)
        got += [r[-2:] for r in found]
    assert got == want


def test_only_rows_that_are_due_leave_the_state(spark):
    out = new_run_dir(spark, "test_due")
    feed, topic = f"{out}/feed", "lab7-sensors-d1-SCD41-co2"

    def run(name, rows):
        _write_batch(spark, feed, name, [_msg(topic, s, v, o) for o, s, v in rows])
        readings = ingest.payload_readings(read_replay(spark, f"{feed}/*", MESSAGES))
        _run(ordered.flag_changes_stream(readings, delay="2 minutes"), out, "changes")
        return sorted((r.offset, r.flag) for r in spark.read.parquet(f"{out}/changes").collect())

    def waiting():
        state = spark.read.format("statestore").option("stateVarName", "waiting").load(f"{out}/ck-changes")
        return sorted(r.offset for r in state.selectExpr("explode(user_map_value.rows.offset) AS offset").collect())

    # Out of order, over several minutes and with a copy; the watermark comes to 190 s.
    assert run("b1", [(5, 310, 900), (2, 130, 900), (0, 10, 500), (1, 70, 900), (1, 70, 900), (3, 185, 500)]) \
        == [(0, "no"), (1, "yes"), (3, "no")]
    assert waiting() == [5]
    # 100 s is too late by now; 200 s belongs before the reading that waits.
    assert run("b2", [(90, 100, 500), (4, 200, 500), (6, 900, 500)]) == [(0, "no"), (1, "yes"), (3, "no"), (5, "yes")]
    assert waiting() == [6]


def test_streamed_throttle_equals_batch(spark):
    from fleetlens.operators import sequences

    out = new_run_dir(spark, "test_throttle")
    feed = f"{out}/feed"
    rows = [_msg(f"lab7-sensors-d{i % 2}-BH1750-illumination", 3000 + 11 * i + i * i % 17, i * 37 % 101, i) for i in range(150)]
    for k in range(3):
        _write_batch(spark, feed, f"b{k}", rows[50 * k:50 * k + 50])
    _write_batch(spark, feed, "b9", [_msg(f"lab7-sensors-d{i}-BH1750-illumination", 99999, 1, 900 + i) for i in range(2)])
    readings = ingest.payload_readings(read_replay(spark, f"{feed}/*", MESSAGES))
    _run(ordered.throttled_mean_stream(readings), out, "means")
    batch = ingest.payload_readings(spark.read.schema(MESSAGES).parquet(f"{feed}/b[0-2]"))
    want = {(r.offset, r.mean) for r in sequences.throttled_mean(batch).collect()}
    assert {(r.offset, r.mean) for r in spark.read.parquet(f"{out}/means").collect()} == want and want


def _later_file_first(spark):
    """A broker log in two files, of which the one stored first holds the later times."""
    root = new_run_dir(spark, "test_file_order")
    series = ("BH1750-illumination", "SCD41-co2", "RPR0521RS-proximity")
    rows = [_msg(f"lab7-sensors-d1-{series[i // 4 % 3]}", 7 * i, i * 37 % 11 * 100, i) for i in range(600)]
    # Another device's readings a day later let the watermark pass all these.
    last = [_msg(f"lab7-sensors-d9-{name}", 99_999, 1, 900 + i) for i, name in enumerate(series)]
    for own in (rows[300:] + last, rows[:300]):
        spark.createDataFrame(own, MESSAGES).coalesce(1).write.mode("append").parquet(f"{root}/messages.parquet")
    return root


def _check_file_order(spark, name):
    from fleetlens.plans import queries, streams

    root = _later_file_first(spark)
    want = getattr(queries, name)(spark, root).filter("device_id = 'd1'")
    got = getattr(streams, f"{name}_stream")(spark, root).filter("device_id = 'd1'").select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []


def test_flag_changes_do_not_depend_on_the_order_of_files(spark):
    _check_file_order(spark, "threshold_changes")


def test_parts_give_back_each_record_once_and_in_order():
    topics = ["t-s-d1-A-b", "t-s-d1-B-a"]
    rows = [(i * 7_919_000 % 400_000_000, topics[i % 2], i % 3, i, "d1", "AB"[i % 2], "ba"[i % 2], i / 4) for i in range(100)]
    rows += rows[:20]
    kept = {}
    for k in range(3):
        frame = pd.DataFrame(rows[k * 40:k * 40 + 40], columns=ordered.Reading._fields)
        for start, columns, names in ordered._slices(frame):
            kept.setdefault(start, []).append(ordered._part(columns, names))
    got = [r for start in sorted(kept) for r in ordered._readings(*ordered._in_order(kept[start]))]
    assert got == sorted({ordered.Reading(*row) for row in rows})
    assert len(kept) == 5


def test_adjacent_hits_do_not_depend_on_the_order_of_files(spark):
    _check_file_order(spark, "consecutive_pattern")


def test_throttled_means_do_not_depend_on_the_order_of_files(spark):
    _check_file_order(spark, "throttled_mean")


def test_trailing_means_do_not_depend_on_the_order_of_files(spark):
    _check_file_order(spark, "trailing_mean")


def test_windows_of_a_file_stored_late_are_not_lost(spark):
    from fleetlens.plans import streams

    root, start = new_run_dir(spark, "test_line_files"), 1_777_852_800_000
    for seconds in ((1000, 2000), (100, 200)):
        rows = [(f"lab7-sensors-d1-SCD41-co2,{start + 1000 * s},500", "relay.log", s) for s in seconds]
        spark.createDataFrame(rows, "line string, source string, line_no long").coalesce(1) \
            .write.mode("append").parquet(f"{root}/lines.parquet")
    ends = [int(r.window_end.timestamp()) - start // 1000 for r in streams.watermarked_stats_stream(spark, root).collect()]
    assert sorted(ends) == [110, 120, 130, 210, 220, 230, 1010, 1020, 1030]


def test_packs_hold_the_rows_of_one_key_and_stay_small():
    topics = [f"t-s-d{i}-A-{m}" for i in range(3) for m in "xy"]
    rows = [(i * 1000, topics[i * i % 6], 0, i, f"d{i * i % 6 // 2}", "A", "xy"[i * i % 2], i / 4) for i in range(5000)]
    frame = pd.DataFrame(rows, columns=ordered.Reading._fields)
    got = []
    for start, columns, names in ordered._slices(frame):
        for pack in ordered._packs(["device_id"], start, columns, names).to_pylist():
            records = np.frombuffer(pack["records"], ordered._RECORD)
            assert 0 < len(records) <= ordered.PACK and set(pack["device_id_names"]) == {pack["device_id"]}
            own = list(zip(*(pack[f"{name}_names"] for name in ordered._NAMES)))
            got += ordered._readings({c: records[c] for c in ordered._COLUMNS}, own)
    assert sorted(got) == [ordered.Reading(*row) for row in rows]


def test_means_of_short_decimals_equal_those_of_exact_sums(monkeypatch):
    rows = [ordered.Reading(i * i % 7 + 5 * i, "t", 0, i, "d1", "s", "m", round(i * 37.7 % 11 - 5, i % 7)) for i in range(200)]
    rows.sort()
    operator = ordered.TrailingMean(30)
    fast = operator.release(rows, None)
    monkeypatch.setattr(ordered, "MILLIONTHS", float("nan"))
    assert operator.release(rows, None) == fast


def test_only_readings_that_matter_are_looked_at_one_by_one():
    names = [("a", "d1", "S", "proximity"), ("b", "d1", "S", "co2")]
    columns = {"name": np.array([0, 0, 1, 1, 1, 0, 0]), "value": np.array([9.0, 9, 9, 9, 9, 1, 9])}
    assert ordered.AdjacentHits(5.0, 10).matters(columns, names).tolist() == [True, True, True, False, False, False, True]
    assert ordered.FlagChanges(5.0).matters(columns, names).tolist() == [True, False, False, False, False, True, True]
