"""Jobs over the daily dataset: the sales feed per store and product, stock snapshots and the product master.

Most jobs start from *current* sales: valid ISO dates, and per (store_id, product_id, date) the row with the latest
``loaded_at``. One shuffle by (store_id, product_id) serves both this selection and all per-series features of a job.
Store 1 carries a large share of the rows, which is why nothing here partitions by store alone: series keys spread the
hot store over many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import (
    calendar_columns,
    cyclical_columns,
    day_of_week,
    is_iso_date_text,
    parse_iso_date,
    seasonal_columns,
    weekend_flag,
)
from shelfcast.functions.values import nan_to_null, nan_to_null_all
from shelfcast.operators import outliers, series
from shelfcast.operators.current import SALES_KEY, current_sales, current_stock, latest_products, merge_latest
from shelfcast.operators.features import interaction_features as add_interactions
from shelfcast.operators.features import select_numeric as numeric_only
from shelfcast.operators.fill import fill_mean as mean_fill
from shelfcast.operators.joins import enrich, enrich_rare_nulls, with_last_known
from shelfcast.operators.quantiles import approx_quantiles, column_quantiles
from shelfcast.operators.scaling import fit_scaler
from shelfcast.operators.splitting import split_whole_table
from shelfcast.operators.summaries import daily_summaries, trailing_fences
from shelfcast.plans.common import load, materialized, output_dir, publish, publish_as, read_versions
from shelfcast.plans.loading import split_loadable
from shelfcast.sources.tables import table_path

SERIES = ("store_id", "product_id")
ORDER = ("date",)
MEASURES = ("units_sold", "revenue", "unit_price")
SALES_COLUMNS = ("store_id", "product_id", "date", "units_sold", "revenue", "unit_price", "on_promo")


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily sales (see the module docstring)."""
    return current_sales(load(spark, data_dir, "store_product_daily"))


def _sales_fill(spark: SparkSession, data_dir: str, forward: bool, backward: bool) -> DataFrame:
    cur = sales(spark, data_dir).select(*SALES_COLUMNS)
    return series.fill_gaps(cur, ["units_sold", "revenue", "unit_price", "on_promo"], ORDER, SERIES,
                            forward=forward, backward=backward)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with each gap in the sales figures carried forward from the last known value of the series."""
    return _sales_fill(spark, data_dir, True, False)


def backward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with each gap in the sales figures filled from the next known value of the series."""
    return _sales_fill(spark, data_dir, False, True)


def fill_table_order(spark: SparkSession, data_dir: str, **layout) -> DataFrame:
    """Current sales filled down the whole table in (store_id, product_id, date) order, crossing series: forward,
    then backward where nothing came before."""
    cur = sales(spark, data_dir).select(*SALES_COLUMNS)
    return series.fill_gaps(cur, ["units_sold", "revenue", "unit_price", "on_promo"],
                            ("store_id", "product_id", "date"), (), forward=True, backward=True, **layout)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales with missing units, revenue and price replaced by the column mean (as DOUBLE)."""
    cur = materialized(sales(spark, data_dir).select("store_id", "product_id", "date", *MEASURES))
    return mean_fill(cur, list(MEASURES))


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold 1, 7, 14 and 30 rows earlier within each series."""
    cur = sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold")
    return series.with_lags(cur, "units_sold", (1, 7, 14, 30), ORDER, SERIES)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30-row mean, deviation, minimum and maximum of units sold within each series."""
    cur = sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold")
    return series.with_rolling(cur, "units_sold", (7, 14, 30), series.ROLLING_STATS, ORDER, SERIES)


def supervised_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples of 30 input rows and 7 target rows of units sold, stride one, within each series."""
    cur = sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold")
    return series.supervised_samples(cur, ["units_sold"], 30, 7, ORDER, SERIES)


def chronological_split(spark: SparkSession, data_dir: str, out_dir: str | None = None, **layout) -> DataFrame:
    """Current sales in (date, store_id, product_id) order: the first 80% of rows train, the rest test. Train and
    test are written as separate tables; the labelled union is returned."""
    cur = sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold")
    labelled = split_whole_table(cur, ("date", "store_id", "product_id"), 0.2, **layout)
    folder = output_dir(spark, "chronological_split", out_dir)
    labelled.write.partitionBy("split").parquet(folder)
    return spark.read.schema(labelled.schema).parquet(folder)  # a side without rows has no folder


def _units_bounds(cur: DataFrame) -> outliers.Bounds:
    return outliers.iqr_bounds(cur, "units_sold")


def outliers_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales without the rows whose units sold are interquartile-range outliers."""
    cur = materialized(sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold", "revenue"))
    return outliers.treat_outliers(cur, "units_sold", _units_bounds(cur), "remove")


def outliers_cap_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current units sold clamped to the interquartile-range fences (as DOUBLE)."""
    cur = materialized(sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold"))
    return outliers.treat_outliers(cur, "units_sold", _units_bounds(cur), "cap")


def outliers_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current units sold with interquartile-range outliers replaced by the last good value of the series."""
    cur = materialized(sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold"))
    return outliers.treat_outliers(cur, "units_sold", _units_bounds(cur), "ffill", SERIES, ORDER)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sales measure: exact quartile fences, mean and deviation, and how many values each rule flags.

    All three measures share each pass: one sketch pass and one bracket pass for the exact quartiles, one pass for
    means and deviations, and one pass counting both rules' flags.
    """
    cur = materialized(sales(spark, data_dir).select(*MEASURES))
    quartiles = column_quantiles(cur, list(MEASURES), [0.25, 0.75])
    moments = cur.agg(*[e for i, c in enumerate(MEASURES) for e in (
        F.avg(nan_to_null(c)).alias(f"m{i}"), F.stddev_samp(nan_to_null(c)).alias(f"s{i}"))]).first()
    bounds = {}
    for i, c in enumerate(MEASURES):
        n, (q1, q3) = quartiles[c]
        iqr = outliers.Bounds("iqr", None if q1 is None else q1 - 1.5 * (q3 - q1),
                              None if q1 is None else q3 + 1.5 * (q3 - q1), n, q1, q3)
        m, sd = moments[f"m{i}"], moments[f"s{i}"]
        z = outliers.Bounds("zscore", None if not sd else m - 3 * sd, None if not sd else m + 3 * sd, n,
                            mean=m, std=sd)
        bounds[c] = (iqr, z)
    flags = cur.agg(*[e for i, c in enumerate(MEASURES) for e in (
        F.count_if(outliers.outlier_flag(c, bounds[c][0])).alias(f"i{i}"),
        F.count_if(outliers.outlier_flag(c, bounds[c][1])).alias(f"z{i}"))]).first()
    rows = []
    for i, c in enumerate(MEASURES):
        iqr, z = bounds[c]
        rows.append((c, iqr.n, iqr.q1, iqr.q3, iqr.lower, iqr.upper, flags[f"i{i}"], z.mean, z.std, flags[f"z{i}"]))
    return spark.createDataFrame(
        rows, "column_name STRING, n BIGINT, q1 DOUBLE, q3 DOUBLE, lower_fence DOUBLE, upper_fence DOUBLE, "
              "iqr_outliers BIGINT, mean DOUBLE, std DOUBLE, zscore_outliers BIGINT")


def outlier_capped_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold capped at the quartile fences, then lags and a 7-row mean of the capped values per series."""
    cur = materialized(sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold"))
    bounds = _units_bounds(cur)
    capped = cur.select("store_id", "product_id", "date", outliers.capped("units_sold", bounds).alias("capped"))
    w = series.series_window(SERIES, ORDER)
    exprs = series.lag_exprs(w, "capped", (1, 7), name="lag_{k}")
    exprs.update(series.rolling_exprs(w, "capped", (7,), ("mean",), name="{s}_{n}"))
    return capped.select("*", *[c.alias(n) for n, c in exprs.items()])


def daily_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-series daily features: current sales with the latest product revision's category and base price,
    weekday and weekend flag, lags and rolling statistics of units sold. Written as a table."""
    cur = sales(spark, data_dir)
    w = series.series_window(SERIES, ORDER)
    exprs = series.lag_exprs(w, "units_sold", (1, 7), name="lag_{k}")
    exprs.update(series.rolling_exprs(w, "units_sold", (7,), ("mean", "max"), name="{s}_{n}"))
    exprs.update(series.rolling_exprs(w, "units_sold", (30,), ("mean",), name="{s}_{n}"))
    feats = cur.select("store_id", "product_id", "date", F.col("units_sold").cast("double").alias("units_sold"),
                       "revenue", "on_promo", *[c.alias(n) for n, c in exprs.items()])
    products = latest_products(load(spark, data_dir, "product_catalog")).select("product_id", "category",
                                                                                 "base_price")
    joined = enrich(feats, products, ["product_id"])
    out = joined.select("store_id", "product_id", "date", "units_sold", "revenue", "on_promo", "category",
                        "base_price", day_of_week("date").alias("day_of_week"),
                        weekend_flag("date").alias("is_weekend"), "lag_1", "lag_7", "mean_7", "max_7", "mean_30")
    return publish(out, output_dir(spark, "daily_feature_table", out_dir))


def build_training_samples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training samples from current units sold: cap at the quartile fences, standardise with the population
    deviation, then cut 30-row inputs with 7-row targets per series. Writes the samples, the capping bounds and the
    scaling statistics; returns the samples."""
    cur = materialized(sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold"))
    bounds = _units_bounds(cur)
    capped = cur.withColumn("units_sold", outliers.capped("units_sold", bounds))
    scaler = fit_scaler(capped, "standard", ["units_sold"])
    scaled = scaler.transform(capped, ["units_sold"])
    samples = series.supervised_samples(scaled, ["units_sold"], 30, 7, ORDER, SERIES)
    folder = output_dir(spark, "build_training_samples", out_dir)
    stats = scaler.to_frame(spark).unionByName(spark.createDataFrame(
        [("iqr_cap", "units_sold", bounds.n, bounds.lower, bounds.upper)],
        "method STRING, column_name STRING, n BIGINT, center DOUBLE, scale DOUBLE"))
    publish_as(stats.coalesce(1), folder, "statistics")
    return publish_as(samples, folder, "samples")


def join_current_sales_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales rows paired with the current stock snapshot of the same store, product and day."""
    cur = current_sales(load(spark, data_dir, "store_product_daily"), SALES_KEY).select(
        "store_id", "product_id", "date", "units_sold", "revenue")
    stock = current_stock(load(spark, data_dir, "stock_levels"), SALES_KEY).select(
        "store_id", "product_id", "date", "on_hand", "on_order", "unit_cost")
    return enrich_rare_nulls(cur, stock, ["store_id", "product_id", "date"], ["product_id"], how="inner")


def sales_with_last_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sales rows with the last stock snapshot known by that day, and how many days old it is."""
    cur = sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold", "revenue")
    stock = current_stock(load(spark, data_dir, "stock_levels")).select(
        "store_id", "product_id", "date", "on_hand", "on_order", "unit_cost")
    return with_last_known(cur, stock, SERIES, "date", "snapshot_date").withColumn(
        "days_old", F.date_diff("date", "snapshot_date"))


def complete_daily_series(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current sales with a row for every calendar day between a series' first and last; days without a row sold 0.
    Written as a table."""
    cur = sales(spark, data_dir).select("store_id", "product_id", "date", "units_sold", "revenue")
    out = series.complete_days(cur, "date", SERIES, {"units_sold": 0, "revenue": 0.0})
    return publish(out, output_dir(spark, "complete_daily_series", out_dir))


def _as_loaded(raw: DataFrame) -> DataFrame:
    """Rows whose date text is NULL or valid, date parsed, NaN as NULL; repeats and corrections kept."""
    ok = raw.where(F.col("date").isNull() | is_iso_date_text("date"))
    return nan_to_null_all(ok.withColumn("date", parse_iso_date("date")))


def join_sales_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a loaded sales row and a loaded stock row with equal (store_id, product_id, date)."""
    left = _as_loaded(load(spark, data_dir, "store_product_daily"))
    right = _as_loaded(load(spark, data_dir, "stock_levels"))
    return enrich_rare_nulls(left, right, ["store_id", "product_id", "date"], ["product_id", "date"], how="inner",
                             right_suffix="_y", left_suffix="_x")


def join_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sales row with every catalog revision of its product (NULL product_id matches NULL)."""
    return enrich(load(spark, data_dir, "store_product_daily"), load(spark, data_dir, "product_catalog"),
                  ["product_id"])


def filled_with_calendar(rows: DataFrame, fill: Sequence[str], date: str) -> DataFrame:
    """Any table of dated rows with missing numbers in ``fill`` replaced by the column's mean, plus calendar and weekend
    columns of ``date``. The rows are written once, because the means need them all before the first is filled."""
    filled = mean_fill(materialized(rows, "rows-to-fill"), fill)
    return filled.select("*", *[c.alias(n) for n, c in calendar_columns(date).items()],
                         weekend_flag(date).alias("is_weekend"))


def prepare_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines prepared like daily sales: part attributes, gaps filled with means, calendar and seasonal columns."""
    lines = spark.read.parquet(table_path(data_dir, "lineitem")).select(
        "l_orderkey", "l_partkey", "l_linenumber", "l_quantity", "l_extendedprice",
        F.col("l_shipdate").cast("date").alias("ship_date"))
    parts = spark.read.parquet(table_path(data_dir, "part")).select(
        F.col("p_partkey").alias("l_partkey"), "p_brand", "p_type", "p_size", "p_retailprice")
    joined = enrich(lines, parts.where("l_partkey IS NOT NULL"), ["l_partkey"])
    out = filled_with_calendar(joined, ["l_quantity", "l_extendedprice", "p_size", "p_retailprice"], "ship_date")
    season = seasonal_columns("ship_date")
    return out.select("l_orderkey", "l_partkey", "l_linenumber", "l_quantity", "l_extendedprice", "p_brand", "p_type",
                      "p_size", "p_retailprice", "ship_date", "year", "month", "week", "day_of_week", "quarter",
                      season.pop("day_of_year").alias("day_of_year"), "is_weekend",
                      *[c.alias(n) for n, c in season.items()])


def prepare_daily_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loaded sales with every catalog revision of the product, numeric gaps filled with the column mean over the
    joined rows, plus calendar and weekend columns. Rows with an invalid date are set aside with the reason. The folder
    gets two tables, ``sales`` (returned) and ``quarantine``."""
    loaded, rejected = split_loadable(load(spark, data_dir, "store_product_daily"), [])
    joined = enrich(loaded, nan_to_null_all(load(spark, data_dir, "product_catalog")), ["product_id"])
    folder = output_dir(spark, "prepare_daily_sales", out_dir)
    publish_as(rejected, folder, "quarantine")
    out = filled_with_calendar(joined, ["units_sold", "revenue", "unit_price", "pack_size", "base_price"], "date")
    return publish_as(out, folder, "sales")


def upsert_product_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge the catalog's revisions into the current product table (one row per product, latest revision).

    ``target`` keeps one folder for each version of the table. The revisions are merged into the latest version, if
    there is one, and written as the next. The merge is order-free and idempotent.
    """
    updates = nan_to_null_all(load(spark, data_dir, "product_catalog"))
    target = output_dir(spark, "product_catalog_current", target)
    versions = read_versions(spark, target, updates.schema)
    latest = versions.agg(F.max("version")).first()[0]
    current = None if latest is None else versions.where(F.col("version") == latest).drop("version")
    merged = merge_latest(current, updates, ["product_id"], "updated_at")
    return publish(merged, os.path.join(target, f"version={(latest or 0) + 1}"), "overwrite")


def weekly_category_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current sales per store, product category and week (Saturday to Friday, dated by its Friday), as a table.

    Sales are first summed per product, so only those sums meet the catalog, and products need no distinct count.
    """
    friday = F.date_add("date", F.pmod(4 - F.weekday("date"), F.lit(7)))
    products = (sales(spark, data_dir).groupBy("store_id", "product_id", friday.alias("date"))
                .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue")))
    catalog = latest_products(load(spark, data_dir, "product_catalog")).select("product_id", "category")
    weekly = (products.join(catalog, "product_id", "left").groupBy("store_id", "category", "date")
              .agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("weekly_sales"),
                   F.count("product_id").alias("products")))
    return publish(weekly, output_dir(spark, "weekly_category_sales", out_dir))


def select_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of the raw sales feed, every row, values unchanged."""
    return numeric_only(load(spark, data_dir, "store_product_daily"))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text of the sales feed with the day it names and whether it is valid ISO."""
    texts = load(spark, data_dir, "store_product_daily").select(F.col("date").alias("date_text")).distinct()
    return texts.select("date_text", parse_iso_date("date_text").alias("date"),
                        is_iso_date_text("date_text").alias("is_valid"))


def _valid_dates(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return (load(spark, data_dir, table).select(parse_iso_date("date").alias("date"))
            .where(F.col("date").isNotNull()).distinct())


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, ISO week, weekday and quarter of each distinct valid sales date."""
    dates = _valid_dates(spark, data_dir, "store_product_daily")
    return dates.select("date", *[c.alias(n) for n, c in calendar_columns("date").items()])


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of year, ISO week, month, quarter, weekday and cyclical encodings of each distinct valid sales date."""
    dates = _valid_dates(spark, data_dir, "store_product_daily")
    cal, season = calendar_columns("date"), seasonal_columns("date")
    return dates.select("date", season.pop("day_of_year").alias("day_of_year"), cal["week"].alias("week_of_year"),
                        cal["month"].alias("month"), cal["quarter"].alias("quarter"),
                        cal["day_of_week"].alias("day_of_week"), *[c.alias(n) for n, c in season.items()])


def cyclical_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and weekday of each distinct valid stock snapshot day as points on the unit circle."""
    dates = _valid_dates(spark, data_dir, "stock_levels")
    cal = calendar_columns("date")
    enc = {**cyclical_columns(cal["month"], 12, "month"), **cyclical_columns(cal["day_of_week"], 7, "day_of_week")}
    return dates.select("date", cal["month"].alias("month"), cal["day_of_week"].alias("day_of_week"),
                        *[c.alias(n) for n, c in enc.items()])


def weekend_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct parsed stock snapshot day (NULL for missing or invalid text) with its weekend flag."""
    days = load(spark, data_dir, "stock_levels").select(parse_iso_date("date").alias("date")).distinct()
    return days.select("date", weekend_flag("date").alias("is_weekend"))


INTERACTION_PAIRS = (("units_sold", "unit_price"), ("on_promo", "units_sold"),
                     ("units_sold_x_unit_price", "on_promo"), ("units_sold", "discount"))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows with products of the listed column pairs; pairs naming an absent column add nothing."""
    raw = load(spark, data_dir, "store_product_daily").select(
        "store_id", "product_id", "date", "units_sold", "unit_price", "on_promo")
    return add_interactions(raw, INTERACTION_PAIRS)


def approx_quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and median of each sales measure within a rank error of 0.001, from mergeable sketches."""
    raw = load(spark, data_dir, "store_product_daily")
    row = approx_quantiles(raw, list(MEASURES), [0.25, 0.5, 0.75], rank_error=0.001).first()
    rows = []
    for i, c in enumerate(MEASURES):
        q = row[f"q{i}"] or [None, None, None]
        rows.append((c, row[f"n{i}"], q[0], q[1], q[2]))
    return spark.createDataFrame(rows, "column_name STRING, n BIGINT, p25 DOUBLE, p50 DOUBLE, p75 DOUBLE")


def fences_from_stored_sketches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outlier fences of the sales measures for the 30 days ending on each day.

    Writes a small summary per day and measure, and the fences follow from those alone. Fences of any other range of days can be
    had from them too, with :func:`shelfcast.operators.summaries.fences_between`.
    """
    summaries = publish_as(daily_summaries(sales(spark, data_dir), MEASURES), output_dir(spark, "sales_summaries", out_dir), "summaries")
    return trailing_fences(summaries)
