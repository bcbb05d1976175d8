"""Compare a Spark result with the rows DuckDB computes from SQL over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["messages", "lines", "mqtt_log", "samples", "frames", "calibrations", "commands"]


def run_sql(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(pdf)))
    for c in pdf.columns:
        s = pdf[c].reset_index(drop=True)
        if pd.api.types.infer_dtype(s) == "date":
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            s = s.map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v)
        out[c] = s
    return out


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same rows as multisets, numbers within tolerance, columns by name."""
    a, e = _normalise(actual), _normalise(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    order = key or list(a.columns)
    a = a.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    e = e.sort_values(order, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.where(~ok)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} differ, e.g. {a.iloc[bad[:3]].to_dict('records')} vs {e.iloc[bad[:3]].to_dict('records')}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            xs = [int(v) if isinstance(v, (np.integer,)) else v for v in xs]
            ys = [int(v) if isinstance(v, (np.integer,)) else v for v in ys]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} differ, e.g. {a.iloc[bad[:3]].to_dict('records')} vs {e.iloc[bad[:3]].to_dict('records')}"
