"""Reports on how later data differ from what a model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.distributions import distribution_shift
from shelfcast.plans.common import load, output_dir, publish
from shelfcast.plans.weekly import CONDITIONS, HOLDOUT_START


def drift_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far the distribution of each store condition moved from the training to the holdout weeks. Written as a table."""
    rows = load(spark, data_dir, "store_weekly_features")
    report = distribution_shift(rows, CONDITIONS, parse_iso_date("date") >= F.lit(HOLDOUT_START).cast("date"))
    names = [c.replace("first", "train").replace("second", "holdout") for c in report.columns]
    return publish(report.toDF(*names).coalesce(1), output_dir(spark, "drift_report", out_dir))
