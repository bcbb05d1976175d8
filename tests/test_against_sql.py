"""Every query with expected-result SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from fleetlens.plans import datasets, history, jobs, queries, streams
from tests.sql_check import assert_same, run_sql

SQL_FOLDER = Path(__file__).resolve().parent.parent / "fleetlens" / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))
# Queries checked on the small tables only, because they run a whole job.
JOB_LIKE = {n for n in NAMES if n.endswith("_job")} | {"stats_split", "sink_dynamic_topic",
                                                        "sink_fixed_topic", "message_dedup"}


def _query(name):
    for module in (jobs, history, datasets, streams, queries):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_expected_sql(spark, sf001, sf0001, name):
    root = sf0001 if name in JOB_LIKE else sf001
    actual = _query(name)(spark, root).toPandas()
    expected = run_sql((SQL_FOLDER / f"{name}.sql").read_text(), root)
    assert_same(actual, expected[list(actual.columns)])
