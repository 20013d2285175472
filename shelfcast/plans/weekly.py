"""Jobs over the weekly dataset: department sales per store and week, weekly store conditions, store attributes.

Series are (store, dept) ordered by date. Per-series jobs first collapse repeated rows with a map-side-combined
grouping, then compute all their window features over one shuffle by series. Where features need only sales, the
store-week and store attribute joins come after the windows, so a join that stays a sort-merge join does not force
the windows to shuffle again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns, parse_iso_date
from shelfcast.functions.values import nan_to_null
from shelfcast.operators import outliers, series
from shelfcast.operators.copies import collapse_copies, expand_copies
from shelfcast.operators.current import distinct_weekly, latest_per_key
from shelfcast.operators.fill import MARKDOWNS, fill_markdowns
from shelfcast.operators.joins import enrich
from shelfcast.operators.quantiles import near_quantiles
from shelfcast.operators.scaling import FittedScaler, fit_scaler, fit_scalers
from shelfcast.operators.splitting import split_per_series
from shelfcast.plans.common import load, materialized, output_dir, publish, publish_as

SERIES = ("store", "dept")
ORDER = ("date",)
TABLE_ORDER = ("store", "dept", "date")


def store_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly store conditions with exact repeats once, date parsed (rows sharing (store, date) are copies)."""
    feats = load(spark, data_dir, "store_weekly_features").withColumn("date", parse_iso_date("date"))
    return latest_per_key(feats, ["store", "date"], None)


def weekly_sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store, department and week: sales, store type, first markdown, previous week's sales and the mean of
    the last seven rows' sales."""
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly"))
    w = series.series_window(SERIES, ORDER)
    feats = weekly.select(
        "store", "dept", "date", "weekly_sales",
        F.lag("weekly_sales", 1).over(w).alias("prev_sales"),
        F.avg("weekly_sales").over(w.rowsBetween(-6, 0)).alias("avg_sales_7"))
    markdown = store_weeks(spark, data_dir).select("store", "date", nan_to_null("markdown1").alias("markdown1"))
    stores = load(spark, data_dir, "store_profiles").select("store", "type")
    out = enrich(enrich(feats, stores, ["store"]), markdown, ["store", "date"])
    return out.select("store", "dept", "date", "weekly_sales", "type",
                      F.coalesce("markdown1", F.lit(0.0)).alias("markdown1"), "prev_sales", "avg_sales_7")


def filter_store_dept(spark: SparkSession, data_dir: str, store: int = 1, dept: int | None = None) -> DataFrame:
    """The raw weekly rows of one store and department, unchanged. Without ``dept``, the store's smallest one."""
    raw = load(spark, data_dir, "dept_weekly")
    if dept is None:
        dept = raw.where(F.col("store") == store).agg(F.min("dept")).first()[0]
    return raw.where((F.col("store") == store) & (F.col("dept") == dept))


def _parsed_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "dept_weekly").withColumn("date", parse_iso_date("date"))


def join_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly sales row with every condition row of its store-week (the right is_holiday renamed)."""
    feats = load(spark, data_dir, "store_weekly_features").withColumn("date", parse_iso_date("date"))
    return enrich(_parsed_weekly(spark, data_dir), feats, ["store", "date"], right_suffix="_features")


def join_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly sales row with its store's format and size."""
    return enrich(_parsed_weekly(spark, data_dir), load(spark, data_dir, "store_profiles"), ["store"])


def fill_markdowns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly store conditions with missing markdowns as 0."""
    feats = load(spark, data_dir, "store_weekly_features").withColumn("date", parse_iso_date("date"))
    return fill_markdowns(feats).select("store", "date", *MARKDOWNS, "temperature", "cpi")


def _rolling(spark: SparkSession, data_dir: str, stat: str) -> DataFrame:
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")
    return series.with_rolling(weekly, "weekly_sales", (7, 14, 30), (stat,), ORDER, SERIES)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30-row means of weekly sales per (store, dept)."""
    return _rolling(spark, data_dir, "mean")


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30-row sample deviations of weekly sales per (store, dept)."""
    return _rolling(spark, data_dir, "std")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30-row minimums of weekly sales per (store, dept)."""
    return _rolling(spark, data_dir, "min")


def rolling_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 7, 14 and 30-row maximums of weekly sales per (store, dept)."""
    return _rolling(spark, data_dir, "max")


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of weekly sales over the trailing 30 rows per (store, dept)."""
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")
    return series.with_trend(weekly, "weekly_sales", 30, ORDER, SERIES)


def _weekly_table_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")


def lag_features_table_order(spark: SparkSession, data_dir: str, **layout) -> DataFrame:
    """Weekly sales 1, 7, 14 and 30 rows earlier down the whole table in (store, dept, date) order."""
    return series.with_lags(_weekly_table_order(spark, data_dir), "weekly_sales", (1, 7, 14, 30), TABLE_ORDER,
                            (), **layout)


def rolling_features_table_order(spark: SparkSession, data_dir: str, **layout) -> DataFrame:
    """Trailing 7, 14, 30-row mean, deviation, minimum and maximum down the whole table."""
    return series.with_rolling(_weekly_table_order(spark, data_dir), "weekly_sales", (7, 14, 30),
                               series.ROLLING_STATS, TABLE_ORDER, (), name="{s}_{n}", **layout)


def rolling_trend_table_order(spark: SparkSession, data_dir: str, **layout) -> DataFrame:
    """Trailing 30-row least-squares slope down the whole table."""
    return series.with_trend(_weekly_table_order(spark, data_dir), "weekly_sales", 30, TABLE_ORDER, (),
                             name="trend", **layout)


def supervised_windows_table_order(spark: SparkSession, data_dir: str, **layout) -> DataFrame:
    """Samples of 30 inputs and 7 targets cut from weekly sales read down the whole table."""
    return series.supervised_samples(_weekly_table_order(spark, data_dir), ["weekly_sales"], 30, 7, TABLE_ORDER,
                                     (), **layout)


def _enriched_weekly(spark: SparkSession, data_dir: str, facts: DataFrame) -> DataFrame:
    feats = load(spark, data_dir, "store_weekly_features").withColumn("date", parse_iso_date("date"))
    joined = enrich(facts, feats, ["store", "date"], right_suffix="_features")
    return enrich(joined, load(spark, data_dir, "store_profiles"), ["store"])


def prepare_weekly_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None, **layout) -> DataFrame:
    """Weekly sales enriched with store conditions and attributes, markdowns zero-filled, every other gap filled
    down the whole (store, dept, date)-ordered table (forward, then backward), plus calendar columns. Written as a
    table.

    Repeated rows are kept in the output. Copies of a row fill identically, so the fill runs over distinct rows with
    a copy count and the copies are generated again afterwards: a heavily repeated row never piles up in the one
    range bucket its key belongs to.
    """
    facts = _parsed_weekly(spark, data_dir)
    enriched = fill_markdowns(_enriched_weekly(spark, data_dir, facts))
    enriched = enriched.select(*[nan_to_null(f.name, f.dataType).alias(f.name) for f in enriched.schema.fields])
    to_fill = [c for c in enriched.columns if c not in TABLE_ORDER and c not in MARKDOWNS]
    counted = collapse_copies(enriched)
    filled = series.fill_gaps(counted, to_fill, TABLE_ORDER, (), forward=True, backward=True, **layout)
    filled = expand_copies(filled)
    out = filled.select("*", *[c.alias(n) for n, c in calendar_columns("date").items()])
    return publish(out, output_dir(spark, "prepare_weekly_sales", out_dir))


def prepare_weekly_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout weeks with the same store conditions, attributes and calendar columns as training rows."""
    holdout = load(spark, data_dir, "dept_weekly_holdout").withColumn("date", parse_iso_date("date"))
    out = fill_markdowns(_enriched_weekly(spark, data_dir, holdout))
    return out.select("*", *[c.alias(n) for n, c in calendar_columns("date").items()])


def weekly_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-series weekly feature table: deduplicated sales with store conditions and attributes, gaps filled
    within each (store, dept) series, then lags, rolling mean and deviation and a 30-row trend of filled sales,
    plus calendar columns. Written as a table."""
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")
    feats = store_weeks(spark, data_dir).drop("is_holiday")
    feats = feats.select(*[nan_to_null(f.name, f.dataType).alias(f.name) for f in feats.schema.fields])
    joined = enrich(enrich(weekly, feats, ["store", "date"]), load(spark, data_dir, "store_profiles"), ["store"])
    joined = fill_markdowns(joined)
    filled = series.fill_gaps(joined, ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment", "type",
                                       "size"], ORDER, SERIES, forward=True, backward=True)
    w = series.series_window(SERIES, ORDER)
    exprs = {}
    exprs.update(series.lag_exprs(w, "weekly_sales", (1, 7, 14, 30), name="lag_{k}"))
    exprs.update(series.rolling_exprs(w, "weekly_sales", (7, 30), ("mean", "std"), name="{s}_{n}"))
    with_pos = filled.withColumn("__pos", F.row_number().over(w))
    exprs["trend_30"] = series.trend_expr(w, "weekly_sales", 30, F.col("__pos"))
    cal = calendar_columns("date")
    out = with_pos.select(
        "store", "dept", "date", "weekly_sales", "temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment",
        "type", "size", *[c.alias(n) for n, c in exprs.items()],
        cal["year"].alias("year"), cal["week"].alias("week"), cal["month"].alias("month"))
    return publish(out, output_dir(spark, "weekly_feature_table", out_dir))


def weekly_holdout_feature_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The holdout weeks with the columns of the weekly feature table, ready for scoring. Written as a table.

    Each series is its training weeks followed by its holdout weeks. Holdout sales are unknown, so lags and statistics
    reach back to the training weeks and thin out with distance.
    """
    past = distinct_weekly(load(spark, data_dir, "dept_weekly")).select(*TABLE_ORDER, "weekly_sales",
                                                                        F.lit(False).alias("is_holdout"))
    ahead = load(spark, data_dir, "dept_weekly_holdout").select(
        "store", "dept", parse_iso_date("date").alias("date"), F.lit(True).alias("is_holdout"))
    feats = store_weeks(spark, data_dir).select("store", "date", *[nan_to_null(c).alias(c) for c in CONDITIONS])
    joined = fill_markdowns(enrich(past.unionByName(ahead, allowMissingColumns=True), feats, ["store", "date"]))
    order = ("is_holdout", "date")
    filled = series.fill_gaps(joined, ["weekly_sales", "temperature", "fuel_price", "cpi", "unemployment"], order, SERIES,
                              forward=True, backward=True)
    filled = filled.withColumn("weekly_sales", F.when(~F.col("is_holdout"), F.col("weekly_sales")))
    w = series.series_window(SERIES, order)
    exprs = series.lag_exprs(w, "weekly_sales", (1, 7, 14, 30), name="lag_{k}")
    exprs.update(series.rolling_exprs(w, "weekly_sales", (7, 30), ("mean", "std"), name="{s}_{n}"))
    exprs["trend_30"] = series.trend_expr(w, "weekly_sales", 30, F.col("__pos"), skip_missing=True)
    rows = filled.withColumn("__pos", F.row_number().over(w)).select("*", *[c.alias(n) for n, c in exprs.items()])
    rows = enrich(rows.where("is_holdout"), load(spark, data_dir, "store_profiles"), ["store"])
    cal = calendar_columns("date")
    out = rows.select(*TABLE_ORDER, "temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment", "type", "size",
                      *exprs, *[cal[c].alias(c) for c in ("year", "week", "month")])
    return publish(out, output_dir(spark, "weekly_holdout_feature_rows", out_dir))


def weekly_supervised_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (store, dept): 30 weeks of [sales, temperature, first markdown] as input, the next 7 as target."""
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")
    feats = store_weeks(spark, data_dir).select("store", "date", nan_to_null("temperature").alias("temperature"),
                                                nan_to_null("markdown1").alias("markdown1"))
    joined = enrich(weekly, feats, ["store", "date"]).withColumn("markdown1", F.coalesce("markdown1", F.lit(0.0)))
    return series.supervised_samples(joined, ["weekly_sales", "temperature", "markdown1"], 30, 7, ORDER, SERIES)


def _weekly_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales rows as stored (repeats included), NaN sales as NULL, date text kept."""
    return load(spark, data_dir, "dept_weekly").withColumn("weekly_sales", nan_to_null("weekly_sales"))


def scale_standard(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Weekly sales standardised with the population deviation; the fitted statistics are written."""
    rows = _weekly_rows(spark, data_dir).select("store", "dept", "date", "weekly_sales")
    scaler = fit_scaler(rows, "standard", ["weekly_sales"])
    publish(scaler.to_frame(spark).coalesce(1), output_dir(spark, "scale_standard_stats", stats_dir))
    return scaler.transform(rows, ["weekly_sales"])


def scale_minmax(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Temperature, fuel price and CPI of the weekly store conditions rescaled to [0, 1]; the fitted minimum and
    range are written for later transforms."""
    rows = load(spark, data_dir, "store_weekly_features").select("store", "date", "temperature", "fuel_price",
                                                                 "cpi")
    scaler = fit_scaler(rows, "minmax", ["temperature", "fuel_price", "cpi"])
    publish(scaler.to_frame(spark).coalesce(1), output_dir(spark, "scale_minmax_stats", stats_dir))
    return scaler.transform(rows)


def scale_transform(spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01") -> DataFrame:
    """Standard scaling fitted on weeks before ``cutoff`` and applied to the weeks from it on."""
    rows = _weekly_rows(spark, data_dir).withColumn("date", parse_iso_date("date")).select(
        "store", "dept", "date", "weekly_sales")
    before = rows.where(F.col("date") < F.lit(cutoff).cast("date"))
    scaler = fit_scaler(before, "standard", ["weekly_sales"])
    return scaler.transform(rows.where(F.col("date") >= F.lit(cutoff).cast("date")), ["weekly_sales"])


def scale_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scaled weekly sales and the values restored from them with the fitted statistics."""
    rows = _weekly_rows(spark, data_dir).select("store", "dept", "date", "weekly_sales")
    scaler = fit_scaler(rows, "minmax", ["weekly_sales"])
    scaled = scaler.transform(rows, ["weekly_sales"]).withColumnRenamed("weekly_sales", "scaled")
    restored = scaler.inverse_transform(scaled.withColumn("weekly_sales", F.col("scaled")), ["weekly_sales"])
    return restored.select("store", "dept", "date", "scaled", F.col("weekly_sales").alias("restored"))


SCALED_CONDITIONS = ("temperature", "fuel_price", "markdown1", "cpi", "unemployment")


def scaler_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both scalers fitted on the weekly store conditions in one pass; the statistics are written as a table."""
    rows = load(spark, data_dir, "store_weekly_features")
    standard, minmax = fit_scalers(rows, ["standard", "minmax"], list(SCALED_CONDITIONS))
    table = standard.to_frame(spark).unionByName(minmax.to_frame(spark))
    return publish(table.coalesce(1), output_dir(spark, "scaler_statistics", out_dir))


HOLDOUT_START = "2025-01-01"
CONDITIONS = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")


def _store_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "store_weekly_features").select("store", parse_iso_date("date").alias("date"), *CONDITIONS)


def save_condition_scaler(spark: SparkSession, data_dir: str, stats_dir: str) -> None:
    """Fit standard scaling of the store conditions on the training weeks and write its statistics."""
    training = _store_conditions(spark, data_dir).where(F.col("date") < F.lit(HOLDOUT_START).cast("date"))
    publish(fit_scaler(training, "standard", list(CONDITIONS)).to_frame(spark).coalesce(1), stats_dir)


def scale_holdout_conditions(spark: SparkSession, data_dir: str, stats_dir: str | None = None) -> DataFrame:
    """Store conditions of the holdout weeks, standardised with saved statistics of the training weeks.

    ``stats_dir`` holds what ``save_condition_scaler`` wrote, and it is an error if it holds nothing. Without it, the
    statistics are fitted and saved first.
    """
    if stats_dir is None:
        stats_dir = output_dir(spark, "condition_scaler", None)
        save_condition_scaler(spark, data_dir, stats_dir)
    scaler = FittedScaler.from_frame(spark.read.parquet(stats_dir), "standard")
    holdout = _store_conditions(spark, data_dir).where(F.col("date") >= F.lit(HOLDOUT_START).cast("date"))
    return scaler.transform(holdout, CONDITIONS)


def chronological_split_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (store, dept) series split at 80% of its rows: earlier weeks train, later weeks test."""
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")
    return split_per_series(weekly, SERIES, ORDER, 0.2)


def scaled_train_test(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-series chronological split, standard scaling fitted on all training rows and applied to both sides.
    Train, test and the fitted statistics are written to separate folders; the labelled rows are returned."""
    weekly = distinct_weekly(load(spark, data_dir, "dept_weekly")).select("store", "dept", "date", "weekly_sales")
    labelled = materialized(split_per_series(weekly, SERIES, ORDER, 0.2))
    scaler = fit_scaler(labelled.where(F.col("split") == "train").withColumnRenamed("weekly_sales", "scaled"),
                        "standard", ["scaled"])
    out = scaler.transform(labelled.withColumn("scaled", F.col("weekly_sales")), ["scaled"])
    out = out.select("store", "dept", "date", "split", "weekly_sales", "scaled")
    folder = output_dir(spark, "scaled_train_test", out_dir)
    publish_as(scaler.to_frame(spark).coalesce(1), folder, "statistics")
    train = publish_as(out.where(F.col("split") == "train"), folder, "train")
    test = publish_as(out.where(F.col("split") == "test"), folder, "test")
    return train.unionByName(test)


def _weekly_flags(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    # A plain scan: re-reading it for the fit and for the flags is as cheap as reading a written copy.
    rows = load(spark, data_dir, "dept_weekly").select("store", "dept", "date", "weekly_sales")
    bounds = outliers.fit_bounds(rows, "weekly_sales", method)
    return rows.withColumn("is_outlier", outliers.outlier_flag("weekly_sales", bounds))


def outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly row flagged when its sales lie outside 1.5 IQR of the exact quartiles."""
    return _weekly_flags(spark, data_dir, "iqr")


def outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weekly row flagged when its sales lie more than 3 sample deviations from the mean."""
    return _weekly_flags(spark, data_dir, "zscore")


def outliers_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly sales clamped to the mean plus or minus three sample deviations."""
    rows = _weekly_rows(spark, data_dir).select("store", "dept", "date", "weekly_sales")
    return outliers.treat_outliers(rows, "weekly_sales", outliers.fit_bounds(rows, "weekly_sales", "zscore"), "cap")


def outliers_iqr_approx(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Weekly rows flagged with quartiles from a mergeable sketch (rank error ``rank_error``), for columns too large for exact
    quantiles. The quartiles used are reported on every row."""
    rows = load(spark, data_dir, "dept_weekly").select("store", "dept", "date", "weekly_sales")
    q1, q3 = near_quantiles(rows, "weekly_sales", [0.25, 0.75], rank_error)
    bounds = outliers.Bounds("iqr", None if q1 is None else q1 - 1.5 * (q3 - q1),
                             None if q1 is None else q3 + 1.5 * (q3 - q1), q1=q1, q3=q3)
    return rows.select("store", "dept", "date", "weekly_sales", F.lit(q1).cast("double").alias("q1"),
                       F.lit(q3).cast("double").alias("q3"),
                       outliers.outlier_flag("weekly_sales", bounds).alias("is_outlier"))
