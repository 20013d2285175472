"""Stored daily summaries of numeric columns, from which quartile fences of any range of days follow without the rows.

A summary is a quantile sketch of fixed size (KLL). Sketches merge, and the rank error of a merged one is as small as that of
its parts: with the default size about 0.2 % of the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import nan_to_null

SKETCH_SIZE = 2000


def daily_summaries(df: DataFrame, columns: Sequence[str], date: str = "date", size: int = SKETCH_SIZE) -> DataFrame:
    """One row per day and column: ``date``, ``column_name``, ``n`` known values and their ``sketch``."""
    values = [nan_to_null(F.col(c).cast("double")) for c in columns]
    days = df.groupBy(F.col(date).alias("date")).agg(
        *[F.count(v).alias(f"n{i}") for i, v in enumerate(values)], *[F.kll_sketch_agg_double(v, size).alias(f"s{i}") for i, v in enumerate(values)])
    return days.select("date", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"s{i}").alias("sketch")) for i, c in enumerate(columns)])))


def fences(n: Column, sketch: Column, multiplier: float = 1.5) -> dict[str, Column]:
    """Quartiles and fences from a sketch of ``n`` values, NULL without values."""
    q1, q3 = (F.kll_sketch_get_quantile_double(F.when(n > 0, sketch), F.lit(p)) for p in (0.25, 0.75))
    return {"q1": q1, "q3": q3, "lower_fence": q1 - multiplier * (q3 - q1), "upper_fence": q3 + multiplier * (q3 - q1)}


def fences_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Per column: ``n``, quartiles and fences of the values from day ``first`` to day ``last``."""
    merged = summaries.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date"))).groupBy("column_name").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("column_name", "n", *[c.alias(name) for name, c in fences(F.col("n"), F.col("sketch")).items()])


def trailing_fences(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each summarised day and column: ``n``, quartiles and fences of the values of the ``days`` days that end on it.

    Tasks work on stretches of ``days`` days. A day's summary goes to its own stretch and to the next one, where it is only
    read.
    """
    number = F.unix_date("date")
    stretch = F.floor(number / days)
    copied = summaries.select("*", number.alias("day"), stretch.alias("own"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
    recent = Window.partitionBy("column_name", "stretch").orderBy("day").rangeBetween(1 - days, 0)
    merged = copied.select("date", "column_name", "own", "stretch", F.sum("n").over(recent).alias("n"),
                           F.kll_merge_agg_double("sketch").over(recent).alias("sketch")).where("own = stretch")
    return merged.select("date", "column_name", "n", *[c.alias(name) for name, c in fences(F.col("n"), F.col("sketch")).items()])
