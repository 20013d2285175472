"""Distances between the distributions of two sets of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import nan_to_null


def distribution_shift(df: DataFrame, columns: Sequence[str], second: Column, ranges: int = 200) -> DataFrame:
    """How far each column's distribution moved from the first to the ``second`` rows of ``df``.

    One row per column: ``first_missing_pct`` and ``second_missing_pct``, ``first_mean`` and ``second_mean``, and ``distance``, the
    largest difference between the shares of known values up to any number (Kolmogorov and Smirnov's). NaN counts as missing.
    What has no rows to rest on is NULL.

    Rows become counts of each value before anything is sorted. The values of a column are cut into ``ranges`` of about equal
    counts, which are added up one by one in parallel; only their totals, one row each, are added up in one task per column.
    """
    rows = df.select(F.when(second, F.lit(1)).otherwise(F.lit(0)).alias("second"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    values = rows.select("second", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v")).select("second", "v.*")
    side = {"first": F.col("second") == 0, "second": F.col("second") == 1}
    counts = values.groupBy("column_name", "value").agg(*[F.count_if(on).alias(name) for name, on in side.items()])
    splits = values.groupBy("column_name").agg(
        F.percentile_approx("value", [i / ranges for i in range(1, ranges)]).alias("splits"),
        *[F.count_if(on & F.col("value").isNotNull()).alias(f"{name}_known") for name, on in side.items()],
        *[F.count_if(on).alias(f"{name}_rows") for name, on in side.items()],
        *[F.avg(F.when(on, F.col("value"))).alias(f"{name}_mean") for name, on in side.items()])
    known = counts.where("value IS NOT NULL").join(splits.select("column_name", "splits"), "column_name")
    placed = known.select("column_name", "value", "first", "second", F.size(F.filter("splits", lambda s: s < F.col("value"))).alias("range"))
    before = Window.partitionBy("column_name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("column_name", "range").agg(F.sum("first").alias("a"), F.sum("second").alias("b")).select(
        "column_name", "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in "ab"])
    upto = Window.partitionBy("column_name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.select("column_name", "range", F.sum("first").over(upto).alias("first"), F.sum("second").over(upto).alias("second"))
    ends = summed.join(starts, ["column_name", "range"]).join(splits, "column_name")
    gap = F.abs(F.try_divide(F.col("first") + F.col("a"), "first_known") - F.try_divide(F.col("second") + F.col("b"), "second_known"))
    distances = ends.groupBy("column_name").agg(F.max(gap).alias("distance"))
    missing = [(100 * F.try_divide(F.col(f"{name}_rows") - F.col(f"{name}_known"), f"{name}_rows")).alias(f"{name}_missing_pct") for name in side]
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name STRING")
    return names.join(splits, "column_name", "left").join(distances, "column_name", "left").select("column_name", *missing, "first_mean", "second_mean", "distance")
