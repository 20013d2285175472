"""Sales forecasts for the weekly and the daily dataset.

A weekly forecast is the level of a series times a yearly pattern that all series share. The level is the mean of a series' known sales. The pattern is a linear model with one coefficient per ISO week and one for
holidays. It is fitted on sales as a share of their level, with a loss that spikes cannot dominate.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.current import current_sales, distinct_weekly
from shelfcast.operators.joins import enrich
from shelfcast.operators.splitting import split_per_series
from shelfcast.plans.common import load, materialized, output_dir, publish, publish_as
from shelfcast.sources.schemas import RAW_SCHEMAS
from shelfcast.sources.tables import read_table

SERIES = ("store", "dept")

#: A pattern has a coefficient for each week of the year; it is fitted on twice as many known weeks at least.
LEAST_WEEKS = 110


def _inputs(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows with the level of their series in ``history`` and the model's inputs. A series without known sales has the mean
    level of the others."""
    levels = history.groupBy(*SERIES).agg(F.avg("weekly_sales").alias("level"))
    usual = levels.agg(F.avg("level")).first()[0] or 0.0
    return (enrich(rows, levels, SERIES).fillna({"level": usual})
            .withColumn("week", F.weekofyear("date")).withColumn("holiday", F.col("is_holiday").cast("double")))


def fit_pattern(history: DataFrame) -> PipelineModel | None:
    """Fit the yearly pattern on the known sales of all series with a level above zero. None if they are fewer than
    ``LEAST_WEEKS``, which cannot tell a pattern."""
    known = _inputs(history, history).where("weekly_sales IS NOT NULL AND level > 0")
    if known.limit(LEAST_WEEKS).count() < LEAST_WEEKS:
        return None
    stages = [
        OneHotEncoder(inputCols=["week"], outputCols=["weeks"], handleInvalid="keep"),
        VectorAssembler(inputCols=["weeks", "holiday"], outputCol="features"),
        LinearRegression(labelCol="share", predictionCol="pattern", loss="huber", regParam=0.001, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(known.withColumn("share", F.col("weekly_sales") / F.col("level")))


def forecast(model: PipelineModel | None, rows: DataFrame, history: DataFrame) -> DataFrame:
    """``rows`` with a ``forecast`` from the pattern and the levels in ``history``; without a model, the level alone."""
    inputs = _inputs(rows, history)
    predicted = model.transform(inputs) if model else inputs.withColumn("pattern", F.lit(1.0))
    return predicted.select(*rows.columns, (F.col("level") * F.col("pattern")).alias("forecast"))


def forecast_weekly_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the last fifth of each series from the weeks before, and the holdout weeks from all known weeks.

    Writes both models (if there are enough weeks to fit them), the forecasts (returned), and the mean absolute error on the test weeks beside that of forecasting
    each series' mean.
    """
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly"))
    known = materialized(split_per_series(weekly, SERIES, ("date",), 0.2), "known-weeks")
    train, test = known.where("split = 'train'"), known.where("split = 'test'")
    holdout = load(spark, data_dir, "dept_weekly_holdout").select(
        *SERIES, parse_iso_date("date").alias("date"), "is_holiday", F.lit("holdout").alias("split"),
        F.lit(None).cast("double").alias("weekly_sales"))
    folder = output_dir(spark, "forecast_weekly_sales", out_dir)
    parts = []
    for name, rows, history in (("test", test, train), ("holdout", holdout, known)):
        model = fit_pattern(history)
        if model:
            model.save(os.path.join(folder, f"model_{name}"))
        parts.append(forecast(model, rows, history).select(*SERIES, "date", "split", "weekly_sales", "forecast"))
    out = publish_as(parts[0].unionByName(parts[1]), folder, "forecasts")
    means = train.groupBy(*SERIES).agg(F.avg("weekly_sales").alias("mean"))
    errors = enrich(out.where("split = 'test'"), means, SERIES).where("weekly_sales IS NOT NULL AND mean IS NOT NULL").agg(
        F.count("*").alias("weeks"), F.avg(F.abs(F.col("weekly_sales") - F.col("forecast"))).alias("error"),
        F.avg(F.abs(F.col("weekly_sales") - F.col("mean"))).alias("error_of_means"))
    publish_as(errors, folder, "test_error")
    return out


def _add_up(rows: DataFrame, **totals: Callable[[str], Column]) -> DataFrame:
    """Rows per store, department and date, with totals per store (``dept`` NULL) and over all stores (``store`` NULL too)."""
    stores = rows.groupBy("store", "date").agg(*[total(c).alias(c) for c, total in totals.items()])
    whole = stores.groupBy("date").agg(*[total(c).alias(c) for c, total in totals.items()])
    return rows.unionByName(stores, allowMissingColumns=True).unionByName(whole, allowMissingColumns=True)


def reconcile(base: DataFrame, value: str = "base_forecast") -> DataFrame:
    """Adds ``forecast``: of all values that add up over the levels, those with the least squared differences from ``value``.

    ``base`` has one row per date for each department (store and dept known), store (dept NULL) and for the total (both NULL).
    The least squares have a closed form. With n departments in a store, all of them move by the same
    (store value - sum of the departments' values - error of the total) / (1 + n), and the total's error follows from the stores.
    """
    departments = base.where("dept IS NOT NULL")
    sums = departments.groupBy("store", "date").agg(F.sum(value).alias("parts"), F.count(value).alias("n"))
    stores = sums.join(base.where("store IS NOT NULL AND dept IS NULL").select("store", "date", F.col(value).alias("own")), ["store", "date"])
    share = F.col("n") / (1 + F.col("n"))
    whole = stores.groupBy("date").agg(
        F.sum(F.col("parts") + share * (F.col("own") - F.col("parts"))).alias("pulled"), (1 + F.sum(share)).alias("weight"))
    whole = whole.join(base.where("store IS NULL").select("date", F.col(value).alias("all")), "date").select(
        "date", ((F.col("pulled") - F.col("all")) / F.col("weight")).alias("error"))
    moves = stores.join(whole, "date").select("store", "date", ((F.col("own") - F.col("parts") - F.col("error")) / (1 + F.col("n"))).alias("move"))
    moved = departments.join(moves, ["store", "date"]).select("store", "dept", "date", (F.col(value) + F.col("move")).alias("forecast"))
    return enrich(base, _add_up(moved, forecast=F.sum), ["store", "dept", "date"])


def reconciled_forecasts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecasts of the holdout weeks for departments, stores and the total that add up. Written as a table.

    Stores and the total have sales histories of their own, summed over the departments to forecast, and one yearly pattern is
    fitted on all levels. Levels are means of the last year, in which each week of the year counts once.
    """
    listed = load(spark, data_dir, "dept_weekly_holdout").select(*SERIES, parse_iso_date("date").alias("date"), "is_holiday").distinct()
    known = distinct_weekly(load(spark, data_dir, "dept_weekly")).where("weekly_sales IS NOT NULL")
    known = known.join(listed.select(*SERIES).distinct(), [*SERIES], "left_semi")
    history = materialized(_add_up(known, weekly_sales=F.sum, is_holiday=F.bool_or), "all-levels")
    last = history.agg(F.max("date")).first()[0]
    recent = history.where(F.col("date") > F.date_sub(F.lit(last).cast("date"), 364))
    rows = _add_up(listed, is_holiday=F.bool_or)
    base = forecast(fit_pattern(history), rows, recent).withColumnRenamed("forecast", "base_forecast")
    found = reconcile(materialized(base.drop("is_holiday"), "base-forecasts"))
    level = F.when(F.col("store").isNull(), "total").when(F.col("dept").isNull(), "store").otherwise("dept")
    return publish(found.select(level.alias("level"), *SERIES, "date", "base_forecast", "forecast"),
                   output_dir(spark, "reconciled_forecasts", out_dir))


#: Days over which recent sales are averaged as inputs of the daily forecast.
SPANS = (7, 14, 30, 90, 365)


def recent_sales(sales: DataFrame, starts: list[date], ahead: int = 7, active: int = 30) -> DataFrame:
    """Inputs to forecast each series on each of the ``ahead`` days from each start: its mean daily units over the last ``SPANS`` days
    before the start, and how its weekday usually compares with them.

    A series takes part in a start if it has a row in the ``active`` days before. All inputs use rows before the start alone.
    """
    units, age = F.coalesce("units_sold", F.lit(0)), F.date_diff("start", "date")
    seen = sales.withColumn("start", F.explode(F.array(*map(F.lit, starts)))).where(age.between(1, max(SPANS)))
    days = F.array(*[F.sum(F.when((F.weekday("date") == d) & (age <= 91), units)) / 13 for d in range(7)])
    series = seen.groupBy("store_id", "product_id", "start").agg(
        *[(F.coalesce(F.sum(F.when(age <= n, units)), F.lit(0)) / n).alias(f"mean_{n}") for n in SPANS],
        days.alias("days"), F.min(age).alias("age")).where(F.col("age") <= active)
    dated = series.withColumn("date", F.explode(F.sequence("start", F.date_add("start", ahead - 1))))
    return dated.withColumn("same_weekday", F.coalesce(F.get("days", F.weekday("date")), F.lit(0.0))).drop("days")


def forecast_daily_units(spark: SparkSession, data_dir: str, out_dir: str | None = None, ahead: int = 7, trials: int = 8) -> DataFrame:
    """Forecast the units of each active series on the seven days after the last sales day, and compare with the next delivery.

    A linear model weighs the recent means of a series. It learns from ``trials`` earlier weeks, each forecast from the days before
    it. Writes the model, the forecasts (returned), and the mean squared error beside those of forecasting 0 and the mean of the last
    30 days.
    """
    sales = materialized(current_sales(load(spark, data_dir, "store_product_daily")).select("store_id", "product_id", "date", "units_sold"), "sales")
    last = sales.agg(F.max("date")).first()[0]
    folder = output_dir(spark, "forecast_daily_units", out_dir)
    start = (last or date.today()) + timedelta(days=1)
    key = ["store_id", "product_id", "date"]
    past = recent_sales(sales, [start - timedelta(days=ahead * k) for k in range(1, trials + 1)], ahead)
    past = materialized(enrich(past, sales, key).fillna({"units_sold": 0}), "past-weeks")  # the fit reads them several times
    rows = recent_sales(sales, [start], ahead)
    inputs = [f"mean_{n}" for n in SPANS] + ["same_weekday"]
    if past.limit(LEAST_WEEKS).count() == LEAST_WEEKS:
        model = Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"),
                                 LinearRegression(labelCol="units_sold", predictionCol="forecast", regParam=0.01)]).fit(past)
        model.save(os.path.join(folder, "model"))
        rows = model.transform(rows)
    else:
        rows = rows.withColumn("forecast", F.col("mean_30"))
    sales_schema = RAW_SCHEMAS["store_product_daily"]
    delivered = current_sales(read_table(spark, data_dir, "store_product_followup", sales_schema)).select(*key, "units_sold", F.lit(True).alias("there"))
    found = enrich(rows, delivered, key).withColumn("units_sold", F.when(F.col("there"), F.col("units_sold")).otherwise(0))
    out = publish_as(found.select(*key, "forecast", "units_sold", "mean_30"), folder, "forecasts")
    known = out.where("units_sold IS NOT NULL")
    errors = {"error": F.col("forecast"), "error_of_zero": F.lit(0), "error_of_means": F.col("mean_30")}
    publish_as(known.agg(F.count("*").alias("days"), *[F.avg((F.col("units_sold") - c) ** 2).alias(n) for n, c in errors.items()]), folder, "errors")
    return out.drop("mean_30")
