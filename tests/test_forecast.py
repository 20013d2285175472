"""Forecasts cover every row, beat simple ones, and do not look at the sales they are tested on."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from shelfcast.operators.current import distinct_weekly
from shelfcast.plans.common import load
from shelfcast.plans.forecast import forecast_daily_units, forecast_weekly_sales, reconcile, reconciled_forecasts


def test_forecasts_beat_series_means_without_seeing_test_sales(spark, sf):
    folder = tempfile.mkdtemp(prefix="forecast-", dir="/tmp")
    out = forecast_weekly_sales(spark, sf, os.path.join(folder, "first"))
    rows = {(r["store"], r["dept"], r["date"], r["split"]): r for r in out.collect()}
    assert len(rows) == out.count()
    assert all(r["forecast"] is not None and math.isfinite(r["forecast"]) for r in rows.values())
    assert sum(k[3] == "holdout" for k in rows) == load(spark, sf, "dept_weekly_holdout").count()
    error = spark.read.parquet(os.path.join(folder, "first", "test_error")).first()
    assert error["weeks"] >= 200 and error["error"] < error["error_of_means"]

    changed = os.path.join(folder, "changed")  # made up: test weeks with other sales
    test = out.where("split = 'test'").select("store", "dept", F.col("date").cast("string").alias("date"), F.lit(1e6).alias("new"))
    (load(spark, sf, "dept_weekly").join(test, ["store", "dept", "date"], "left")
     .withColumn("weekly_sales", F.coalesce("new", "weekly_sales")).drop("new")
     .write.parquet(os.path.join(changed, "dept_weekly.parquet")))
    load(spark, sf, "dept_weekly_holdout").write.parquet(os.path.join(changed, "dept_weekly_holdout.parquet"))
    for r in forecast_weekly_sales(spark, changed, os.path.join(folder, "second")).where("split = 'test'").collect():
        assert math.isclose(r["forecast"], rows[(r["store"], r["dept"], r["date"], "test")]["forecast"], rel_tol=1e-6)


@pytest.mark.parametrize("weeks", [0, 1, 3])
def test_forecasts_of_very_short_histories(spark, tiny, tmp_path, weeks):
    folder = str(tmp_path)
    rows = [(1, 1, f"2024-01-{5 + 7 * i:02}", 40.0 if i < 2 else None, False) for i in range(weeks)]
    schema = "store long, dept long, date string, weekly_sales double, is_holiday boolean"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/dept_weekly.parquet")
    ahead = [(1, 1, "2025-01-03", False), (1, 2, "2025-01-03", False), (2, 1, "2025-01-10", True)]
    spark.createDataFrame(ahead, "store long, dept long, date string, is_holiday boolean").write.parquet(f"{folder}/dept_weekly_holdout.parquet")
    found = forecast_weekly_sales(spark, folder).collect()
    assert {r["forecast"] for r in found if r["split"] == "holdout"} == {40.0 if weeks else 0.0}
    assert all(math.isfinite(r["forecast"]) for r in found)
    assert all(math.isfinite(r["forecast"]) for r in reconciled_forecasts(spark, folder).collect())


def test_reconciled_values_are_the_nearest_that_add_up(spark):
    rng = np.random.default_rng(2)
    keys = [(1, d) for d in range(4)] + [(2, 0)] + [(3, d) for d in range(2)]
    levels = [*keys, (1, None), (2, None), (3, None), (None, None)]
    base = rng.normal(100, 50, len(levels))
    df = spark.createDataFrame([(*k, "2025-01-03", float(b)) for k, b in zip(levels, base)], "store long, dept long, date string, base_forecast double")
    parts = np.array([[own == k or (own[1] is None and own[0] in (k[0], None)) for k in keys] for own in levels], dtype=float)
    want = parts @ np.linalg.lstsq(parts, base, rcond=None)[0]
    found = {(r["store"], r["dept"]): r["forecast"] for r in reconcile(df).collect()}
    np.testing.assert_allclose([found[k] for k in levels], want, rtol=1e-9)


def test_reconciled_forecasts_beat_series_means(spark, sf, tmp_path):
    weekly = distinct_weekly(load(spark, sf, "dept_weekly")).withColumn("date", F.col("date").cast("string"))
    first = sorted(r[0] for r in weekly.select("date").distinct().collect())[-26]
    past, later = weekly.where(F.col("date") < first), weekly.where(F.col("date") >= first)
    past.write.parquet(str(tmp_path / "dept_weekly.parquet"))
    later.drop("weekly_sales").write.parquet(str(tmp_path / "dept_weekly_holdout.parquet"))
    found = reconciled_forecasts(spark, str(tmp_path)).toPandas()
    sums = found.groupby(["level", "date"])["forecast"].sum().unstack("level")
    np.testing.assert_allclose(sums["dept"], sums["total"], rtol=1e-9)
    np.testing.assert_allclose(sums["store"], sums["total"], rtol=1e-9)
    assert np.isfinite(found["base_forecast"]).all() and set(found["level"]) == {"dept", "store", "total"}
    means = past.groupBy("store", "dept").agg(F.avg("weekly_sales").alias("mean")).toPandas()
    found["date"] = found["date"].astype(str)
    known = later.toPandas().merge(means).merge(found, on=["store", "dept", "date"]).dropna(subset=["weekly_sales", "mean"])
    assert len(known) > 150
    assert (known["weekly_sales"] - known["forecast"]).abs().mean() < (known["weekly_sales"] - known["mean"]).abs().mean()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_daily_forecasts_beat_recent_means(spark, request, folder, tmp_path):
    out = forecast_daily_units(spark, request.getfixturevalue(folder), str(tmp_path / "daily"))
    rows = out.toPandas()
    assert not rows.duplicated(["store_id", "product_id", "date"]).any() and np.isfinite(rows["forecast"]).all()
    assert (rows.groupby(["store_id", "product_id"], dropna=False).size() == 7).all()
    errors = spark.read.parquet(str(tmp_path / "daily" / "errors")).first()
    print(errors)
    if errors["days"] >= 1000:
        assert errors["error"] < min(errors["error_of_zero"], errors["error_of_means"])


def test_daily_forecasts_of_hardly_any_sales(spark, tmp_path):
    schema = "store_id long, product_id long, date string, units_sold long, revenue double, unit_price double, on_promo boolean, loaded_at timestamp_ntz"
    for name in ("store_product_daily", "store_product_followup"):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert forecast_daily_units(spark, str(tmp_path)).collect() == []


def test_daily_model_is_fitted_on_stored_rows(spark, sf, monkeypatch):
    plans, fit = [], Pipeline.fit
    monkeypatch.setattr(Pipeline, "fit", lambda self, rows: plans.append(rows._jdf.queryExecution().optimizedPlan().toString()) or fit(self, rows))
    forecast_daily_units(spark, sf)
    assert len(plans) == 1 and "Join" not in plans[0]
