"""Data-quality jobs over the raw tables as stored (repeats included)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import quality
from shelfcast.operators.joins import join_coverage
from shelfcast.operators.keys import minimal_keys
from shelfcast.plans.common import load, output_dir, publish
from shelfcast.sources.schemas import DAILY_TABLES, WEEKLY_TABLES
from shelfcast.sources.tables import table_path


def missing_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing percentage of each column of the sales feed that has any missing value."""
    return quality.missing_percentages(load(spark, data_dir, "store_product_daily"))


def missing_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Columns of the weekly store conditions missing in more than ``threshold`` percent of rows."""
    return quality.missing_alerts(load(spark, data_dir, "store_weekly_features"), threshold)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows of the sales feed on all columns and on the (store_id, product_id, date) key.

    The two groupings are independent jobs and are submitted together.
    """
    raw = load(spark, data_dir, "store_product_daily")
    key = ["store_id", "product_id", "date"]
    with ThreadPoolExecutor(max_workers=2) as pool:
        whole = pool.submit(quality.duplicate_rows, raw)
        keyed = pool.submit(quality.duplicate_rows, raw, key)
        rows = [("all", whole.result()), (",".join(key), keyed.result())]
    return spark.createDataFrame(rows, "subset STRING, duplicate_rows BIGINT")


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and present-value count of each product master column."""
    return quality.column_types(load(spark, data_dir, "product_catalog"))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges, mean and sample deviation of each numeric column of weekly department sales."""
    return quality.numeric_ranges(load(spark, data_dir, "dept_weekly"))


def data_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full quality report of the sales feed, written as a table."""
    report = quality.quality_report(load(spark, data_dir, "store_product_daily"))
    return publish(report.coalesce(1), output_dir(spark, "data_quality_report", out_dir))


def profile_all_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column profiles of all seven raw tables with per-table duplicate counts, written as a table."""
    tables = {name: load(spark, data_dir, name) for name in WEEKLY_TABLES + DAILY_TABLES}
    report = quality.profile_tables(spark, tables)
    return publish(report.coalesce(1), output_dir(spark, "profile_all_tables", out_dir))


JOINS = {
    "features": ("dept_weekly", "store_weekly_features", ["store", "date"]),
    "stores": ("dept_weekly", "store_profiles", ["store"]),
    "products": ("store_product_daily", "product_catalog", ["product_id"]),
    "inventory": ("store_product_daily", "stock_levels", ["store_id", "product_id", "date"]),
}


def join_coverage_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each join of the preparation jobs: rows without a partner and how far repeated keys multiply rows. All rows
    count as stored, and date text is compared as it is. Written as a table."""
    reports = [join_coverage(load(spark, data_dir, left), load(spark, data_dir, right), on)
               .select(F.lit(name).alias("join_name"), "*") for name, (left, right, on) in JOINS.items()]
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return publish(report.coalesce(1), output_dir(spark, "join_coverage_report", out_dir))


#: These tell deliveries apart, not things.
DELIVERY_TIMES = ("loaded_at", "updated_at")


def candidate_keys(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The smallest column sets that identify the rows of each raw table, up to one repeated row in a hundred.

    Corrections repeat the key of an earlier row, so an exact search would miss it. The searches of the tables run side by
    side. Written as a table.
    """
    def search(name: str) -> list[tuple]:
        rows = spark.read.parquet(table_path(data_dir, name))
        found = minimal_keys(rows, [c for c in rows.columns if c not in DELIVERY_TIMES])
        return [(name, list(key), repeated, has_null) for key, repeated, has_null in found]

    tables = (*DAILY_TABLES, *WEEKLY_TABLES, "store_product_followup", "product_exports")
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        keys = [key for found in pool.map(search, tables) for key in found]
    report = spark.createDataFrame(keys, "table_name STRING, key_columns ARRAY<STRING>, repeated_rows BIGINT, has_null BOOLEAN")
    return publish(report.coalesce(1), output_dir(spark, "candidate_keys", out_dir))
