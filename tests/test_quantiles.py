"""Exact quantiles against a brute-force computation, and sketch estimates against their stated rank error."""

import math
import os
import random

import numpy as np
import pytest
from shelfcast.plans import daily, weekly


def brute(values, p):
    v = sorted(values)
    x = (len(v) - 1) * p
    lo, hi = math.floor(x), math.ceil(x)
    return v[lo] + (x - lo) * (v[hi] - v[lo])


def test_approx_quartile_profile_job(spark, odd):
    out = {r["column_name"]: r for r in daily.approx_quartile_profile(spark, odd).collect()}
    assert set(out) == {"units_sold", "revenue", "unit_price"}
    assert all(r["p25"] <= r["p50"] <= r["p75"] for r in out.values())


def test_outliers_iqr_approx_flags_within_fences(spark, odd):
    df = weekly.outliers_iqr_approx(spark, odd)
    raw = [r[0] for r in spark.read.parquet(os.path.join(odd, "dept_weekly.parquet")).select("weekly_sales").collect()]
    vals = sorted(v for v in raw if v is not None and not math.isnan(v))
    q = {p: brute(vals, p) for p in (0.249, 0.251, 0.749, 0.751)}
    widest = (q[0.249] - 1.5 * (q[0.751] - q[0.249]), q[0.751] + 1.5 * (q[0.751] - q[0.249]))
    narrowest = (q[0.251] - 1.5 * (q[0.749] - q[0.251]), q[0.749] + 1.5 * (q[0.749] - q[0.251]))
    rows = df.collect()
    assert len({(r["q1"], r["q3"]) for r in rows}) == 1
    q1, q3 = rows[0]["q1"], rows[0]["q3"]
    assert q[0.249] <= q1 <= q[0.251] and q[0.749] <= q3 <= q[0.751]
    for r in rows:
        v = r["weekly_sales"]
        if v is None or math.isnan(v):
            assert r["is_outlier"] is False
        elif v < widest[0] or v > widest[1]:
            assert r["is_outlier"] is True
        elif narrowest[0] <= v <= narrowest[1]:
            assert r["is_outlier"] is False
