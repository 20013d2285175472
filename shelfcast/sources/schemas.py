"""Declared schemas of the raw inputs, as delivered: dates are text, timestamps have no zone."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(), "INT": T.IntegerType(), "DOUBLE": T.DoubleType(), "STRING": T.StringType(),
    "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _schema(spec: str) -> T.StructType:
    """A schema from ``"name TYPE, name TYPE, ..."``; usable before any session exists."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


RAW_SCHEMAS: dict[str, T.StructType] = {
    # weekly sales per store and department
    "dept_weekly": _schema(
        "store BIGINT, dept BIGINT, date STRING, weekly_sales DOUBLE, is_holiday BOOLEAN"),
    # store and department weeks to forecast
    "dept_weekly_holdout": _schema(
        "store BIGINT, dept BIGINT, date STRING, is_holiday BOOLEAN"),
    # weekly conditions per store
    "store_weekly_features": _schema(
        "store BIGINT, date STRING, temperature DOUBLE, fuel_price DOUBLE, markdown1 DOUBLE, markdown2 DOUBLE, "
        "markdown3 DOUBLE, markdown4 DOUBLE, markdown5 DOUBLE, cpi DOUBLE, unemployment DOUBLE, is_holiday BOOLEAN"),
    # store attributes
    "store_profiles": _schema("store BIGINT, type STRING, size BIGINT"),
    # daily sales feed per store and product
    "store_product_daily": _schema(
        "store_id BIGINT, product_id BIGINT, date STRING, units_sold BIGINT, revenue DOUBLE, unit_price DOUBLE, "
        "on_promo BOOLEAN, loaded_at TIMESTAMP_NTZ"),
    # stock snapshots per store, product and day
    "stock_levels": _schema(
        "store_id BIGINT, product_id BIGINT, date STRING, on_hand BIGINT, on_order BIGINT, unit_cost DOUBLE, "
        "loaded_at TIMESTAMP_NTZ"),
    # product master, one row per revision
    "product_catalog": _schema(
        "product_id BIGINT, product_name STRING, category STRING, subcategory STRING, brand STRING, "
        "pack_size INT, base_price DOUBLE, updated_at TIMESTAMP_NTZ"),
}

WEEKLY_TABLES = ("dept_weekly", "dept_weekly_holdout", "store_weekly_features", "store_profiles")
DAILY_TABLES = ("store_product_daily", "stock_levels", "product_catalog")
