"""Windows wait for the source that lags behind, but not for one that has ended."""

from __future__ import annotations

from fleetlens.operators.windows import sliding_stats
from fleetlens.plans.streams import watermarked_stats_stream
from fleetlens.session import new_run_dir
from tests.helpers import BASE, at

KEYS = ["sensor", "metric"]


def _arrive(spark, folder, rows):
    """Lines from ``(source, line_no, seconds, value)``, as one more file of the table."""
    lines = [(f"lab7-sensors-d1-SCD41-co2,{int(at(s).timestamp() * 1000)},{v}", source, n) for source, n, s, v in rows]
    (spark.createDataFrame(lines, "line string, source string, line_no long").coalesce(1)
     .write.mode("append").parquet(f"{folder}/lines.parquet"))


def _ends(stats):
    """Counts by the window's end in seconds."""
    start = int(BASE.timestamp())
    rows = stats.selectExpr("unix_seconds(window_end) AS end", "n").collect()
    assert len({r.end for r in rows}) == len(rows)
    return {r.end - start: r.n for r in rows}


def test_a_lagging_source_loses_nothing_and_an_ended_one_holds_nothing_back(spark):
    out = new_run_dir(spark, "test_sources")
    run = lambda: _ends(watermarked_stats_stream(spark, f"{out}/tables", f"{out}/job"))
    batches = [[("a", i, 10 * i, 1) for i in range(30)] + [("b", 0, 5, 2)],
               [("b", i, 5 + 10 * i, 2) for i in range(8)] + [("a", 0, 0, 1)],
               [("a", 30, 9000, 1), ("b", 8, 40, 2)]]
    _arrive(spark, f"{out}/tables", batches[0])
    assert run() == {}
    _arrive(spark, f"{out}/tables", batches[1])
    # The slower source has reached 75 s; its repeated line counts once.
    assert run() == {10: 2, 20: 4, 30: 6, 40: 6, 50: 6, 60: 6, 70: 6}
    _arrive(spark, f"{out}/tables", batches[2])
    final = run()
    assert run() == final
    # By now it has fallen silent for over an hour. Its own late line misses the windows closed before.
    every = {row for batch in batches for row in batch}
    rows = [("SCD41", "co2", at(s), float(v)) for source, n, s, v in every if (source, n) != ("b", 8)]
    whole = _ends(sliding_stats(spark.createDataFrame(rows, "sensor string, metric string, ts timestamp, value double"),
                                KEYS, "30 seconds", "10 seconds"))
    assert final == {end: n for end, n in whole.items() if end <= 9000}
