"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = ["retail_sales", "request_log", "active_threads", "response_times", "host_utilization", "prompts",
               "tool_calls", "call_samples", "emissions", "agent_spans", "tool_evaluations"]


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def _same(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str] | None = None, tol: float = 1e-6,
                     ordered: bool = False):
    got_pd = spark_df.toPandas()
    columns = list(got_pd.columns)
    assert columns == list(expected.columns), f"columns {columns} != {list(expected.columns)}"
    got, want = rows(got_pd, columns), rows(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        idx = [columns.index(k) for k in key] if key else list(range(len(columns)))
        got = sorted(got, key=lambda r: _sort_key([r[i] for i in idx]))
        want = sorted(want, key=lambda r: _sort_key([r[i] for i in idx]))
    for g, w in zip(got, want):
        assert all(_same(a, b, tol) for a, b in zip(g, w)), f"row {g} != {w}"
