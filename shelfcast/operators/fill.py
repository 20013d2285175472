"""Constant and mean fills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import numeric_columns

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")


def fill_constant(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """NULL and NaN in the named columns that exist become ``value``; absent names are skipped."""
    present = [c for c in columns if c in df.columns]
    dtypes = dict(df.dtypes)
    exprs = {}
    for c in present:
        col = F.col(c)
        missing = col.isNull() | F.isnan(col) if dtypes[c] in ("double", "float") else col.isNull()
        exprs[c] = F.when(missing, F.lit(value).cast(dtypes[c])).otherwise(col)
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def fill_markdowns(df: DataFrame) -> DataFrame:
    """Missing promotional markdowns (markdown1..markdown5, whichever exist) mean no markdown: 0."""
    return fill_constant(df, MARKDOWNS, 0.0)


def fill_mean(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL and NaN in numeric columns with the column's mean over the whole table.

    The filled columns become DOUBLE, so an integer column keeps the fractional mean. The means come from one
    global aggregate (partial aggregation on every task, one tiny final merge) and are applied as literals.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)

    def value(c):
        v = F.col(c).cast("double")
        return F.when(~F.isnan(v), v)

    if not columns:
        return df
    means = df.agg(*[F.avg(value(c)).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    filled = {c: F.coalesce(value(c), F.lit(means[f"m{i}"]).cast("double")) for i, c in enumerate(columns)}
    return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])
