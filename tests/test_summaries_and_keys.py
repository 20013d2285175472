"""Fences from stored summaries stay within their error, and the search for keys finds what trying every column set finds."""

import os
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shelfcast.operators import keys
from shelfcast.operators.distributions import distribution_shift
from shelfcast.operators.keys import minimal_keys
from shelfcast.operators.summaries import fences_between
from shelfcast.plans import daily, quality
from pyspark.sql import functions as F


def check_fences(row, values):
    """The quartiles split the values at 25 and 75 percent, give or take one percent."""
    assert row["n"] == len(values)
    if not len(values):
        assert row["q1"] is None and row["upper_fence"] is None
        return
    for q, share in ((row["q1"], 0.25), (row["q3"], 0.75)):
        assert np.mean(values < q) <= share + 0.01 and np.mean(values <= q) >= share - 0.01
    assert np.isclose(row["upper_fence"], row["q3"] + 1.5 * (row["q3"] - row["q1"]))


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_fences_of_trailing_days(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    rows = daily.sales(spark, path).select("date", *daily.MEASURES).toPandas()
    found = daily.fences_from_stored_sketches(spark, path, str(tmp_path)).collect()
    assert len(found) == 3 * rows["date"].nunique()
    dates = pd.to_datetime(rows["date"]).to_numpy()
    known = {c: rows[c].to_numpy(dtype=float) for c in daily.MEASURES}
    for row in found:
        day = np.datetime64(row["date"])
        inside = (dates <= day) & (dates > day - np.timedelta64(30, "D")) & ~np.isnan(known[row["column_name"]])
        check_fences(row, known[row["column_name"]][inside])
    summaries = spark.read.parquet(os.path.join(tmp_path, "summaries"))
    for row in fences_between(summaries, "2022-06-01", "2023-08-15").collect():
        inside = (dates >= np.datetime64("2022-06-01")) & (dates <= np.datetime64("2023-08-15")) & ~np.isnan(known[row["column_name"]])
        check_fences(row, known[row["column_name"]][inside])


def every_key(rows, columns):
    """Minimal keys by trying all column sets, from the smallest on."""
    rows = rows.drop_duplicates()
    keys = {}
    for size in range(len(columns) + 1):
        for own in combinations(columns, size):
            repeated = len(rows) - (len(rows[list(own)].drop_duplicates()) if own else min(len(rows), 1))
            if len(rows) and 100 * repeated <= len(rows) and not any(set(k) <= set(own) for k in keys):
                keys[own] = (repeated, bool(own) and bool((rows[list(own)] == "None").any(axis=None)))
    return keys


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_keys_match_a_full_search(spark, request, folder, tmp_path):
    path = request.getfixturevalue(folder)
    found = quality.candidate_keys(spark, path, str(tmp_path / "keys")).collect()
    for name in ("store_product_daily", "stock_levels", "product_catalog", "dept_weekly", "store_profiles", "store_weekly_features"):
        table = pq.read_table(os.path.join(path, f"{name}.parquet"))
        rows = pd.DataFrame({c: list(map(repr, table[c].to_pylist())) for c in table.column_names})  # tells NULL from NaN
        want = every_key(rows, [c for c in rows.columns if c not in quality.DELIVERY_TIMES])
        got = {tuple(r["key_columns"]): (r["repeated_rows"], r["has_null"]) for r in found if r["table_name"] == name}
        assert got == want, name


def test_keys_of_small_tables(spark):
    schema = "a int, b string, `c.d` double"
    assert minimal_keys(spark.createDataFrame([], schema), ["a", "b"]) == []
    assert minimal_keys(spark.createDataFrame([(1, "x", None)] * 3, schema), ["a", "b"]) == [((), 0, False)]
    rows = [(1, None, 1.0), (None, "1", 1.0), (2, "x", float("nan")), (2, "y", float("nan")), (1, "x", 2.0)]
    found = minimal_keys(spark.createDataFrame(rows, schema), ["a", "b", "c.d"])
    assert found == [(("a", "b"), 0, True), (("b", "c.d"), 0, True)]
    assert minimal_keys(spark.createDataFrame([(1, "x", 1.0), (1, "x", 2.0)], schema), ["a", "b"]) == []


def test_sets_that_hold_a_key_are_not_counted(spark, monkeypatch):
    counted, count = [], keys.exact_combinations
    monkeypatch.setattr(keys, "exact_combinations", lambda df, sets: counted.extend(sets) or count(df, sets))
    rows = spark.createDataFrame([(i, i % 3, i % 5) for i in range(300)], "id int, a int, b int")
    assert minimal_keys(rows, ["id", "a", "b"]) == [(("id",), 0, False)]
    assert counted == [("id",)]


def test_distribution_shift_of_odd_columns(spark):
    rows = [(0, 1.0, None, 1.0), (0, 2.0, float("nan"), 2.0), (1, 2.0, 1.0, 5.0), (1, 3.0, None, 6.0)]
    df = spark.createDataFrame(rows, "side int, a double, b double, c double")
    found = {r["column_name"]: r for r in distribution_shift(df, ["a", "b", "c"], F.col("side") == 1, ranges=3).collect()}
    assert [found[c]["distance"] for c in "abc"] == [0.5, None, 1.0]
    assert (found["b"]["first_missing_pct"], found["b"]["second_missing_pct"], found["b"]["second_mean"]) == (100.0, 50.0, 1.0)
    assert distribution_shift(df.limit(0), ["a", "b"], F.col("side") == 1).select("distance").collect() == [(None,), (None,)]
