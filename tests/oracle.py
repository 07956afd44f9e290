"""Run DuckDB oracle SQL over the Parquet tables and compare results."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb
import numpy as np
import pandas as pd

from quarry.sources.tables import PROJECT_TABLES


def run_sql(sql: str, base: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if np.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        return pd.Timestamp(v).to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, ordered=False):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(actual.columns)
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in actual.itertuples(index=False, name=None)]
        e = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]
    else:
        a = rows_of(actual, cols)
        e = rows_of(expected, cols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif isinstance(x, float) or isinstance(y, float):
                assert abs(float(x) - float(y)) <= max(abs_, rel * abs(float(y))), f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re_}"
            else:
                if hasattr(x, "date") and hasattr(y, "date") and not isinstance(x, type(y)):
                    x, y = pd.Timestamp(x), pd.Timestamp(y)
                assert x == y, f"row {i} col {c}: {x!r} != {y!r}\n{ra}\n{re_}"
