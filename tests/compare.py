"""Helpers to compare a Spark result with the same result from DuckDB or from plain Python."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.date()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None) -> None:
    """Same columns, same number of rows and equal values (floats within a tolerance)."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected result lacks columns {missing}"
    got_rows = rows_of(got, columns)
    exp_rows = rows_of(expected, columns)
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    if key:
        idx = [columns.index(k) for k in key]
        got_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        exp_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        got_rows.sort(key=_sort_key)
        exp_rows.sort(key=_sort_key)
    for g, e in zip(got_rows, exp_rows):
        assert all(_close(a, b) for a, b in zip(g, e)), f"row differs:\n spark  {g}\n expect {e}"
