"""Typed loading of the raw inputs with quarantine of unusable rows.

Inputs are read with their declared schema, from Parquet or from CSV files with a header. Date text is parsed
strictly; a row whose date text is malformed is not loaded but written unchanged, with the reason, to a quarantine
table beside the typed one. So is a CSV record with a cell that does not fit its column. NaN becomes NULL. Nothing is deduplicated: repeats and corrections are loaded as they
came, for the current views downstream to resolve.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.dates import is_iso_date_text, parse_iso_date
from shelfcast.functions.values import nan_to_null_all
from shelfcast.plans.common import output_dir
from shelfcast.session import Scratch
from shelfcast.sources.cells import MISFIT, split_records, typed_cells
from shelfcast.sources.schemas import RAW_SCHEMAS, WEEKLY_TABLES
from shelfcast.sources.tables import read_csv_table, read_table, table_path


FREE_TEXT = ("product_catalog",)  # tables whose text may hold line breaks

EXPORT_COLUMNS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()), T.StructField("pack_size", T.IntegerType()),
    T.StructField("base_price", T.DoubleType()), T.StructField("valid_from", T.DateType())])
EXPORT_MISSING = ("", "NA", "N/A", "NULL", "null", "NaN", "None")


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A raw input with its declared schema; a missing input raises."""
    if fmt == "parquet":
        return read_table(spark, data_dir, name)
    if fmt == "csv":
        return read_csv_table(spark, table_path(data_dir, name, "csv"), RAW_SCHEMAS[name], name in FREE_TEXT)
    raise ValueError(f"unknown input format {fmt!r}")


def _rejection(df: DataFrame, required: list[str]) -> Column:
    """Why a row cannot be loaded, or NULL when it can."""
    reasons = [F.col(MISFIT)] if MISFIT in df.columns else []
    reasons += [F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required]
    if dict(df.dtypes).get("date") == "string":
        reasons.append(F.when(F.col("date").isNotNull() & ~is_iso_date_text("date"), F.lit("invalid date text")))
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def split_loadable(raw: DataFrame, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejected rows with a ``reason`` column)."""
    tagged = raw.withColumn("__reason", _rejection(raw, required)).drop(MISFIT)
    good = tagged.where(F.col("__reason").isNull()).drop("__reason")
    if dict(good.dtypes).get("date") == "string":
        good = good.withColumn("date", parse_iso_date("date"))
    bad = tagged.where(F.col("__reason").isNotNull()).withColumnRenamed("__reason", "reason")
    return nan_to_null_all(good), bad


def _write_split(raw: DataFrame, required: list[str], folder: str, name: str, rejected: str) -> None:
    """Write the typed rows as table ``name`` and the others as table ``rejected``.

    Typing text cells costs far more than reading typed ones. Records from CSV are therefore typed once and kept until both tables
    are written.
    """
    scratch = Scratch(raw.sparkSession, "typed-records") if MISFIT in raw.columns else None
    if scratch:
        raw = scratch.table(raw, name)
    good, bad = split_loadable(raw, required)
    good.write.parquet(os.path.join(folder, name))
    bad.write.parquet(os.path.join(folder, rejected))
    if scratch:
        scratch.drop(name)


def _load_one(spark: SparkSession, raw: DataFrame, required: list[str], folder: str, name: str) -> DataFrame:
    _write_split(raw, required, folder, name, f"{name}_quarantine")
    return spark.read.parquet(os.path.join(folder, name))


def load_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The sales feed as a typed table (dates parsed, malformed dates quarantined); returns the typed table."""
    raw = read_input(spark, data_dir, "store_product_daily", fmt)
    return _load_one(spark, raw, [], output_dir(spark, "load_sales", out_dir), "store_product_daily")


def load_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """The stock snapshot feed as a typed table (dates parsed, malformed dates quarantined)."""
    raw = read_input(spark, data_dir, "stock_levels", fmt)
    return _load_one(spark, raw, [], output_dir(spark, "load_inventory", out_dir), "stock_levels")


def load_products(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """The product master as delivered, every revision, NaN prices as NULL."""
    raw = read_input(spark, data_dir, "product_catalog", fmt)
    return _load_one(spark, raw, [], output_dir(spark, "load_products", out_dir), "product_catalog")


def load_product_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The records of all CSV files that suppliers' systems exported from the product master, as a typed table.

    Dates are written day first. A record without a product or with a cell that does not fit goes to the quarantine.
    """
    files = spark.read.parquet(table_path(data_dir, "product_exports"))
    records = split_records(files, "content", EXPORT_COLUMNS.names, keep=["export_id"])
    raw = typed_cells(records, EXPORT_COLUMNS, ["export_id"], EXPORT_MISSING, "dd/MM/yyyy", scientific=False)
    return _load_one(spark, raw, ["product_id"], output_dir(spark, "load_product_exports", out_dir), "product_exports")


REQUIRED = {
    "dept_weekly": ["store", "dept", "date"],
    "dept_weekly_holdout": ["store", "dept", "date"],
    "store_weekly_features": ["store", "date"],
    "store_profiles": ["store"],
}


def load_weekly_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Load the four weekly inputs into typed tables and report rows read, loaded and rejected per table.

    All inputs are resolved before anything is written, so a missing input fails the job with no output.
    """
    raws = {name: read_input(spark, data_dir, name, fmt) for name in WEEKLY_TABLES}
    folder = output_dir(spark, "load_weekly_tables", out_dir)
    report = []
    for name, raw in raws.items():
        _write_split(raw, REQUIRED[name], folder, name, f"{name}_rejected")
        loaded = spark.read.parquet(os.path.join(folder, name)).count()
        rejected = spark.read.parquet(os.path.join(folder, f"{name}_rejected")).count()
        report.append((name, loaded + rejected, loaded, rejected))
    return spark.createDataFrame(report, "table_name STRING, rows_read BIGINT, rows_loaded BIGINT, "
                                         "rows_rejected BIGINT")
