"""Comparing a Spark result with a SQL statement run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_views(folder: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        out = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                out.append(None)
            elif isinstance(v, float):
                out.append(round(v, 6) + 0.0)
            elif isinstance(v, (bytes, bytearray, memoryview)):
                out.append(bytes(v))
            elif isinstance(v, np.ndarray):
                out.append(tuple(v.tolist()))
            elif isinstance(v, np.generic):
                out.append(v.item())
            elif isinstance(v, list):
                out.append(tuple(v))
            else:
                out.append(v)
        rows.append(tuple(out))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same_rows(spark_df, con, sql: str, rel_tol: float = 1e-9) -> int:
    """Assert equal multisets of rows (floats compared at 6 places)."""
    got = spark_df.toPandas()
    want = con.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _normalise(got), _normalise(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
    return len(g)
