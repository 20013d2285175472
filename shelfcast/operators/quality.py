"""Data-quality checks: missing shares, duplicate rows, column types and numeric ranges.

Every per-column statistic of a table comes out of a single aggregation (one scan, partial aggregation on every
task), and duplicate counting is one grouping on the compared columns, whose map-side combine collapses a heavily
repeated row before the shuffle. Reports are small (one row per column) and are built from those aggregates.

A value is missing when it is NULL, or NaN in a floating column. Empty text is not missing.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import is_floating, is_missing, is_numeric

PROFILE_SCHEMA = ("column_name STRING, data_type STRING, non_missing BIGINT, missing_pct DOUBLE, "
                  "min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE, std_value DOUBLE")


def duplicate_rows(df: DataFrame, subset: Sequence[str] | None = None) -> int:
    """Rows equal on ``subset`` (all columns by default) to an earlier row: row count minus distinct count.

    NULL equals NULL and NaN equals NaN, as in a grouping. The first occurrence is never counted.
    """
    cols = list(subset) if subset else df.columns
    grouped = df.groupBy(*[F.col(f"`{c}`") for c in cols]).count()
    return grouped.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).alias("d")).first()["d"]


def column_stats(df: DataFrame) -> tuple[int, list[dict]]:
    """Row count and, per column, its type, non-missing count and (numeric columns) min, max, mean, sample std."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields = df.schema.fields
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(~is_missing(c, f.dataType)).alias(f"nm{i}"))
        if is_numeric(f.dataType):
            v = c.cast("double")
            if is_floating(f.dataType):
                v = F.when(~F.isnan(v), v)
            aggs += [F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}"), F.avg(v).alias(f"mean{i}"),
                     F.stddev_samp(v).alias(f"std{i}")]
    row = df.agg(*aggs).first()
    rows = row["__rows"]
    stats = []
    for i, f in enumerate(fields):
        entry = {"column_name": f.name, "data_type": f.dataType.simpleString(), "non_missing": row[f"nm{i}"],
                 "missing_pct": (100.0 * (rows - row[f"nm{i}"]) / rows) if rows else None,
                 "min_value": None, "max_value": None, "mean_value": None, "std_value": None}
        if is_numeric(f.dataType):
            entry.update(min_value=row[f"min{i}"], max_value=row[f"max{i}"], mean_value=row[f"mean{i}"],
                         std_value=row[f"std{i}"])
        stats.append(entry)
    return rows, stats


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, non-missing count, missing percentage and numeric ranges."""
    _, stats = column_stats(df)
    spark = df.sparkSession
    return spark.createDataFrame([tuple(s.values()) for s in stats], PROFILE_SCHEMA)


def missing_percentages(df: DataFrame) -> DataFrame:
    """Percentage of missing values for each column that has any."""
    rows, stats = column_stats(df)
    out = [(s["column_name"], s["missing_pct"]) for s in stats if rows and s["non_missing"] < rows]
    return df.sparkSession.createDataFrame(out, "column_name STRING, missing_pct DOUBLE")


def missing_alerts(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Columns whose missing percentage is strictly above ``threshold``, which is itself a percentage."""
    return missing_percentages(df).where(F.col("missing_pct") > F.lit(threshold))


def numeric_ranges(df: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and sample deviation of each numeric column, missing values skipped."""
    _, stats = column_stats(df.select(*[f.name for f in df.schema.fields if is_numeric(f.dataType)]))
    out = [(s["column_name"], s["min_value"], s["max_value"], s["mean_value"], s["std_value"]) for s in stats]
    return df.sparkSession.createDataFrame(
        out, "column_name STRING, min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE, std_value DOUBLE")


def column_types(df: DataFrame) -> DataFrame:
    """Each column's Spark type name and number of present values."""
    _, stats = column_stats(df)
    out = [(s["column_name"], s["data_type"], s["non_missing"]) for s in stats]
    return df.sparkSession.createDataFrame(out, "column_name STRING, data_type STRING, non_missing BIGINT")


def quality_report(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Profile plus a missing-share alert and the table's duplicate-row count on every row.

    The column statistics and the duplicate count are independent jobs and are submitted together.
    """
    with ThreadPoolExecutor(max_workers=2) as pool:
        stats_job = pool.submit(column_stats, df)
        dups_job = pool.submit(duplicate_rows, df)
        _, stats = stats_job.result()
        dups = dups_job.result()
    out = [(s["column_name"], s["data_type"], s["non_missing"], s["missing_pct"],
            bool(s["missing_pct"] is not None and s["missing_pct"] > threshold), s["min_value"], s["max_value"],
            s["mean_value"], s["std_value"], dups) for s in stats]
    return df.sparkSession.createDataFrame(
        out, "column_name STRING, data_type STRING, non_missing BIGINT, missing_pct DOUBLE, missing_alert BOOLEAN, "
             "min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE, std_value DOUBLE, duplicate_rows BIGINT")


def profile_tables(spark: SparkSession, tables: dict[str, DataFrame], parallel_jobs: int = 4) -> DataFrame:
    """Column profiles of several tables, with each table's duplicate-row count.

    The per-table jobs are independent; up to ``parallel_jobs`` of them are submitted at once so that small tables
    do not leave the cluster idle between jobs.
    """
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        stats_jobs = {name: pool.submit(column_stats, df) for name, df in tables.items()}
        dup_jobs = {name: pool.submit(duplicate_rows, df) for name, df in tables.items()}
        results = {name: (stats_jobs[name].result()[1], dup_jobs[name].result()) for name in tables}
    out = []
    for name, (stats, dups) in results.items():
        out += [(name, s["column_name"], s["data_type"], s["non_missing"], s["missing_pct"], s["min_value"],
                 s["max_value"], s["mean_value"], s["std_value"], dups) for s in stats]
    return spark.createDataFrame(
        out, "table_name STRING, column_name STRING, data_type STRING, non_missing BIGINT, missing_pct DOUBLE, "
             "min_value DOUBLE, max_value DOUBLE, mean_value DOUBLE, std_value DOUBLE, duplicate_rows BIGINT")
