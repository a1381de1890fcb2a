"""Comparison helpers: run expected-result SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_matches(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or sorted(got.columns) == sorted(expected.columns), (
        list(got.columns),
        list(expected.columns),
    )
    cols = list(got.columns)
    assert len(got) == len(expected), (len(got), len(expected))
    order = key or cols
    g = sorted(rows_of(got, cols), key=lambda r: _sort_key([r[cols.index(c)] for c in order]))
    e = sorted(rows_of(expected, cols), key=lambda r: _sort_key([r[cols.index(c)] for c in order]))
    for i, (a, b) in enumerate(zip(g, e)):
        assert _close(a, b, tol), (i, a, b)
