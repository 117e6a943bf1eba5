"""Helpers that compare Spark results with DuckDB answers or with plain Python rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["wiki_dump", "link_state", "route_legs", "airports", "sample_points"]
REL_TOL = 1e-9


def duckdb_rows(sql: str, base_dir: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over views of the tables below ``base_dir``."""
    con = duckdb.connect()
    try:
        for name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        v = float(v)
    if isinstance(v, float) and v.is_integer() and abs(v) >= 2 ** 40:
        return int(v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else ("" if x is None else str(x)))
                 for x in row)


def normalised_rows(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.itertuples(index=False)), key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= REL_TOL * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same columns and the same multiset of rows; doubles within a relative 1e-9."""
    assert list(actual.columns) == list(expected.columns)
    a, b = normalised_rows(actual), normalised_rows(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
