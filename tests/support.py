"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import numpy as np

RAW_TABLES = ("dept_weekly", "dept_weekly_holdout", "store_weekly_features", "store_profiles",
              "store_product_daily", "store_product_followup", "stock_levels", "product_catalog", "lineitem", "part")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _sort_token(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{round(v, 3):.3f}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_token(x) for x in v))
    return (1, str(v))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(_norm(v) for v in r) for r in rows]


def rows_of_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_rows_equal(got_cols, got, want_cols, want, tol: float = 1e-6, context: str = ""):
    assert list(got_cols) == list(want_cols), f"{context}: columns {got_cols} != {want_cols}"
    assert len(got) == len(want), f"{context}: {len(got)} rows != {len(want)} rows"
    got_s = sorted(got, key=lambda r: tuple(_sort_token(v) for v in r))
    want_s = sorted(want, key=lambda r: tuple(_sort_token(v) for v in r))
    bad = [(g, w) for g, w in zip(got_s, want_s) if not _close(g, w, tol)]
    assert not bad, f"{context}: {len(bad)} rows differ, first: {bad[0]}"


def assert_matches_sql(df, folder: str, sql: str, tol: float = 1e-6, context: str = ""):
    gc, g = rows_of_spark(df)
    wc, w = rows_of_sql(folder, sql)
    assert_rows_equal(gc, g, wc, w, tol, context)
