"""Helpers to compare a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and hasattr(v, "ndim") and v.ndim > 0):
        return tuple(_normal(e) for e in list(v))
    if v is None or v is pd.NA or v is pd.NaT or v is np.ma.masked:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))

    def key(row):
        return tuple(
            (v is None, "", round(float(v), 6)) if isinstance(v, (int, float)) and not isinstance(v, bool)
            else (v is None, str(v) if v is not None else "", 0.0)
            for v in row
        )

    return sorted(out, key=key)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Assert the Spark result and the expected frame hold the same multiset of rows (floats with tolerance)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert list(expected.columns) == columns, f"columns differ: {list(expected.columns)} vs {columns}"
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    a, b = _rows(got, columns), _rows(expected, columns)
    for ra, rb in zip(a, b):
        for col, x, y in zip(columns, ra, rb):
            assert _same(x, y, rel, abs_tol), f"{col}: {x!r} vs {y!r} in {ra} / {rb}"


def _same(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, tuple) or isinstance(y, tuple):
        return isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y) and all(
            _same(p, q, rel, abs_tol) for p, q in zip(x, y)
        )
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return x == y
