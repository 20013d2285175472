"""Missing-value handling and column-type helpers.

A floating-point NaN means "missing" in this library, as NULL does. Spark orders NaN above every number and lets one
NaN poison ``avg``, so operators that read a floating column first turn NaN into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING_TYPES = (T.FloatType, T.DoubleType)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOATING_TYPES)


def is_numeric(dtype: T.DataType) -> bool:
    """Integer, floating or decimal. Booleans are not numeric."""
    return isinstance(dtype, INTEGER_TYPES + FLOATING_TYPES + (T.DecimalType,))


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns in table order."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def nan_to_null(column: str | Column, dtype: T.DataType | None = None) -> Column:
    """NULL in place of NaN for a floating column; other columns pass through."""
    c = F.col(column) if isinstance(column, str) else column
    if dtype is not None and not is_floating(dtype):
        return c
    return F.when(~F.isnan(c), c)


def is_missing(column: str | Column, dtype: T.DataType) -> Column:
    """True for NULL, and for NaN in a floating column."""
    c = F.col(column) if isinstance(column, str) else column
    if is_floating(dtype):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column, keeping column order."""
    return df.select(*[
        nan_to_null(f.name).alias(f.name) if is_floating(f.dataType) else F.col(f.name)
        for f in df.schema.fields
    ])
