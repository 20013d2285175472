"""Jobs that look at the whole history of each sales series: levels, seasons, shifts, gaps and local outliers."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.as_known import features_as_known as known_features
from shelfcast.operators.current import distinct_weekly, latest_per_key
from shelfcast.operators.seasonality import decompose, shifts
from shelfcast.operators.series import series_window
from shelfcast.operators.smoothing import filled_gaps, median_slopes, running_level
from shelfcast.operators.whole_series import map_series, numbers, with_columns
from shelfcast.plans import daily, weekly
from shelfcast.plans.common import load, output_dir, publish

#: Weeks and yearly positions are counted from this Friday.
FIRST_WEEK = date(2022, 1, 7)


def _weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")


def _added(df: DataFrame, columns: str) -> StructType:
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def _weeks(table: pa.Table) -> np.ndarray:
    days = table["date"].to_numpy().astype("datetime64[D]")
    return np.where(np.isnat(days), np.nan, (days - np.datetime64(FIRST_WEEK)).astype(float) / 7)


def smoothed_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weekly series with its running level and trend, in which recent weeks weigh most."""
    def smoothed(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        level, trend = running_level(numbers(table, "weekly_sales"), offsets)
        return with_columns(table, level=level, trend=trend)

    rows = _weekly_series(spark, data_dir)
    return map_series(rows, weekly.SERIES, weekly.ORDER, smoothed, _added(rows, "level DOUBLE, trend DOUBLE"))


def robust_trend(spark: SparkSession, data_dir: str, window: int = 30) -> DataFrame:
    """Each weekly series with the median slope of its last ``window`` rows, which single spikes do not bend."""
    def sloped(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        return with_columns(table, robust_trend=median_slopes(numbers(table, "weekly_sales"), offsets, window))

    rows = _weekly_series(spark, data_dir)
    return map_series(rows, weekly.SERIES, weekly.ORDER, sloped, _added(rows, "robust_trend DOUBLE"))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales as a smooth trend, a yearly season and a remainder, for series with two years of known sales."""
    def decomposed(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        sales = numbers(table, "weekly_sales")
        trend, season = decompose(_weeks(table), sales, offsets)
        return with_columns(table, trend=trend, season=season, remainder=sales - trend - season)

    rows = _weekly_series(spark, data_dir)
    return map_series(rows, weekly.SERIES, weekly.ORDER, decomposed, _added(rows, "trend DOUBLE, season DOUBLE, remainder DOUBLE"))


def change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of each weekly series between shifts of its level or season; training can start with the last one."""
    def segmented(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        weeks, sales, found = _weeks(table), numbers(table, "weekly_sales"), []
        for start, end in zip(offsets[:-1], offsets[1:]):
            starts, used = shifts(weeks[start:end], sales[start:end])
            ends = [*starts[1:], end - start]
            found += [(start + a, start + b - 1, number, b - a, used[a:b].mean()) for number, (a, b) in enumerate(zip(starts, ends))]
        first, last, segment, count, level = zip(*found)
        return pa.table({
            **{c: table[c].take(pa.array(first)) for c in weekly.SERIES}, "segment": pa.array(segment, pa.int32()),
            "first_date": table["date"].take(pa.array(first)), "last_date": table["date"].take(pa.array(last)),
            "row_count": pa.array(count, pa.int64()), "level": pa.array(level, pa.float64())})

    known = _weekly_series(spark, data_dir).where("weekly_sales IS NOT NULL")
    return map_series(known, weekly.SERIES, weekly.ORDER, segmented,
                      "store LONG, dept LONG, segment INT, first_date DATE, last_date DATE, row_count LONG, level DOUBLE")


def gap_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily sales with missing units and revenue estimated from the rows before and after, and how uncertain each
    estimate is."""
    def smoothed(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        filled = {}
        for name, column in (("units", "units_sold"), ("revenue", "revenue")):
            filled[f"{name}_filled"], filled[f"{name}_error"] = filled_gaps(numbers(table, column), offsets)
        return with_columns(table.drop_columns(["units_sold", "revenue"]), **filled)

    rows = daily.sales(spark, data_dir).select(*daily.SERIES, "date", "units_sold", "revenue")
    return map_series(rows, daily.SERIES, daily.ORDER, smoothed, _added(
        rows.drop("units_sold", "revenue"), "units_filled DOUBLE, units_error DOUBLE, revenue_filled DOUBLE, revenue_error DOUBLE"))


def _median(sorted_values: Column) -> Column:
    """The median of a sorted array, NULL if it is empty."""
    size = F.size(sorted_values)
    middle = [F.get(sorted_values, F.floor((size - 1 + k) / 2).cast("int")) for k in (0, 1)]
    return F.when(size > 0, (middle[0] + middle[1]) / 2)


def hampel_outliers(spark: SparkSession, data_dir: str, frame: int = 30, limit: float = 3.0) -> DataFrame:
    """Current daily sales with units flagged and capped that lie far from the median of the series' last ``frame`` rows.

    Far means more than ``limit`` deviations: the median distance to the median, scaled to equal the standard deviation of
    normal values.
    """
    rows = daily.sales(spark, data_dir).select(*daily.SERIES, "date", "units_sold")
    recent = series_window(daily.SERIES, daily.ORDER).rowsBetween(1 - frame, Window.currentRow)
    framed = rows.select("*", F.sort_array(F.collect_list("units_sold").over(recent)).alias("recent")).withColumn("median", _median(F.col("recent")))
    apart = F.sort_array(F.transform("recent", lambda x: F.abs(x - F.col("median"))))
    scored = framed.withColumn("apart", apart).withColumn("deviation", 1.4826 * _median(F.col("apart")))
    low, high = (F.col("median") + sign * limit * F.col("deviation") for sign in (-1, 1))
    outlier = F.coalesce(F.abs(F.col("units_sold") - F.col("median")) > limit * F.col("deviation"), F.lit(False))
    capped = F.when(~outlier, F.col("units_sold").cast("double")).when(F.col("units_sold") < F.col("median"), low).otherwise(high)
    return scored.select(*daily.SERIES, "date", "units_sold", "median", "deviation", outlier.alias("is_outlier"), capped.alias("capped"))


def features_as_known(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily training features made only from the rows that had been delivered when each day began. Written as a table.

    Late rows and corrections count from the day after their delivery, so a model trained on these features sees what it will
    see in use.
    """
    def known(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        days = [table[c].to_numpy().astype("datetime64[D]").astype(np.int64) for c in ("date", "loaded_at")]
        series = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        found = known_features(series, *days, numbers(table, "units_sold"))
        rows = table.drop_columns(["loaded_at"]).take(pa.array(found["row"]))
        whole = {c: pa.array(found[c], from_pandas=True).cast(pa.int64()) for c in ("known_days", "lag_1", "lag_7")}
        return pa.table({**{c: rows[c] for c in rows.column_names}, "known_days": whole["known_days"],
                         "last_date": pa.array(found["last"], from_pandas=True).cast(pa.int32()).cast(pa.date32()), "lag_1": whole["lag_1"],
                         "lag_7": whole["lag_7"], **{c: pa.array(found[c], from_pandas=True) for c in ("mean_7", "mean_30")}})

    versions = load(spark, data_dir, "store_product_daily").select(*daily.SERIES, parse_iso_date("date").alias("date"), "units_sold", "loaded_at")
    versions = latest_per_key(versions.where("date IS NOT NULL"), [*daily.SERIES, "date", "loaded_at"], None)
    schema = _added(versions.drop("loaded_at"), "known_days LONG, last_date DATE, lag_1 LONG, lag_7 LONG, mean_7 DOUBLE, mean_30 DOUBLE")
    return publish(map_series(versions, daily.SERIES, ("date", "loaded_at"), known, schema), output_dir(spark, "features_as_known", out_dir))
