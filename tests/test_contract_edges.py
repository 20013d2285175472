"""Edge cases of jobs and operators: one-sided splits, newline dates, versions, constant columns, saved scalers."""

import os
import tempfile

from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.operators.copies import expand_copies
from shelfcast.operators.scaling import FittedScaler, fit_scaler
from shelfcast.plans import daily
from shelfcast.sources.schemas import RAW_SCHEMAS


def test_a_split_may_have_an_empty_side(spark, tiny):
    folder = tempfile.mkdtemp(prefix="one-row-", dir="/tmp")
    sales = spark.read.schema(RAW_SCHEMAS["store_product_daily"]).parquet(os.path.join(tiny, "store_product_daily.parquet"))
    sales.where("product_id IS NOT NULL AND date = '2023-05-05'").limit(1).write.parquet(os.path.join(folder, "store_product_daily.parquet"))
    assert [r["split"] for r in daily.chronological_split(spark, folder).collect()] == ["test"]


def test_a_date_followed_by_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("2023-01-05",), ("2023-01-05\n",)], "t string").select(parse_iso_date("t").alias("d")).collect()
    assert [r["d"] is None for r in rows] == [False, True]


def test_catalog_versions_build_on_each_other(spark, tiny):
    target = tempfile.mkdtemp(prefix="catalog-", dir="/tmp")
    first = daily.upsert_product_catalog(spark, tiny, target)
    second = daily.upsert_product_catalog(spark, tiny, target)
    assert sorted(os.listdir(target))[:2] == ["version=1", "version=2"]
    assert sorted(map(str, first.collect())) == sorted(map(str, second.collect()))


def test_constant_columns_scale_to_exactly_zero_and_scalers_can_be_saved(spark):
    df = spark.range(1003).select(F.lit(0.1).alias("x"), F.col("id").cast("double").alias("y"))
    scaler = fit_scaler(df, "standard", ["x", "y"])
    loaded = FittedScaler.from_frame(scaler.to_frame(spark), "standard")
    assert loaded == scaler
    assert loaded.transform(df).select("x").distinct().collect() == [(0.0,)]


def test_copies_of_few_rows_are_generated_by_many_tasks(spark):
    df = spark.range(40).withColumn("__copies", F.lit(2500)).coalesce(1)
    out = expand_copies(df, chunk_rows=1000)
    assert out.count() == 100_000
    assert out.select(F.spark_partition_id()).distinct().count() > 3
