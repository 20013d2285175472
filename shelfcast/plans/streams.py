"""Streaming jobs over the daily feeds.

Each job streams what matches ``<feed>*.parquet`` in ``data_dir`` (the delivered file or folder of part files, and any
that land later under the same prefix) with the feed's declared schema into a target folder under the shared folder, runs
until the available input is processed, and returns the resulting table. Run again with the same target, a job
resumes from its checkpoint and reads only files it has not seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.common import output_dir
from shelfcast.sources.schemas import RAW_SCHEMAS
from shelfcast.streaming.features import feature_table, maintain_features
from shelfcast.streaming.feeds import compact, current_table, ingest_feed
from shelfcast.streaming.monitor import monitor_feed, quality_counts

SALES = "store_product_daily"
NEXT_SALES = "store_product_followup"
STOCK = "stock_levels"


def _glob(feed: str) -> str:
    return f"{feed}*.parquet"


def ingest_daily_sales_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed into the current sales table (latest loaded_at per store, product and day)."""
    target = output_dir(spark, "sales_current", target)
    ingest_feed(spark, data_dir, target, RAW_SCHEMAS[SALES], _glob(SALES)).awaitTermination()
    return current_table(spark, target, RAW_SCHEMAS[SALES])


def compact_sales_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed into the current table, compact it into a snapshot, and stream the next delivery on top.

    The second run reads a wider set of files with the first one's checkpoint, which records the files already taken in.
    """
    target = output_dir(spark, "sales_compacted", target)
    schema = RAW_SCHEMAS[SALES]
    ingest_feed(spark, data_dir, target, schema, _glob(SALES)).awaitTermination()
    compact(spark, target, schema)
    ingest_feed(spark, data_dir, target, schema, _glob(f"{{{SALES},{NEXT_SALES}}}")).awaitTermination()
    return current_table(spark, target, schema)


def ingest_stock_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the stock snapshots into the current stock table (latest loaded_at per store, product and day)."""
    target = output_dir(spark, "stock_current", target)
    ingest_feed(spark, data_dir, target, RAW_SCHEMAS[STOCK], _glob(STOCK)).awaitTermination()
    return current_table(spark, target, RAW_SCHEMAS[STOCK])


def stream_daily_features(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed and keep per-series lag and 7-row mean features of units sold current."""
    target = output_dir(spark, "daily_stream_features", target)
    maintain_features(spark, data_dir, target, RAW_SCHEMAS[SALES], file_glob=_glob(SALES)).awaitTermination()
    return feature_table(spark, target, RAW_SCHEMAS[SALES])


def stream_quality_monitor(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Stream the sales feed and report running missing-value and repeated-row counts."""
    target = output_dir(spark, "sales_quality_monitor", target)
    monitor_feed(spark, data_dir, target, RAW_SCHEMAS[SALES], _glob(SALES)).awaitTermination()
    return quality_counts(spark, target, RAW_SCHEMAS[SALES])
