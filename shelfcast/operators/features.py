"""Row-wise feature helpers: numeric projection and interaction products."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.values import INTEGER_TYPES, is_floating, numeric_columns


def select_numeric(df: DataFrame) -> DataFrame:
    """Only the integer and floating-point columns, in table order (booleans are not numeric)."""
    return df.select(*numeric_columns(df))


def _factor(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.BooleanType) or isinstance(dtype, INTEGER_TYPES):
        return c.cast("bigint")
    if is_floating(dtype):
        return F.when(~F.isnan(c), c)
    return c


def interaction_features(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Add ``{a}_x_{b} = a * b`` for each pair, in order, skipping pairs that name an absent column.

    A later pair may use the product of an earlier one. Booleans count as 0/1 and integers are widened to BIGINT
    before multiplying, so the product cannot overflow INT; NaN counts as missing.
    """
    for a, b in pairs:
        if a not in df.columns or b not in df.columns:
            continue
        df = df.withColumn(f"{a}_x_{b}", _factor(df, a) * _factor(df, b))
    return df
