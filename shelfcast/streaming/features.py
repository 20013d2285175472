"""Per-series daily features kept up to date as the sales feed streams in.

Each micro-batch is first loaded into the change log (see :mod:`shelfcast.streaming.feeds`). The series the batch
touches, (store_id, product_id) pairs, are the only ones whose features can change: a late row or a correction
alters its own row's features and those of the rows after it in the same series, never another series. So the
batch recomputes exactly those series from the current table (a semi-join with the touched keys, which adaptive
execution broadcasts when the key set is small) and writes the fresh rows under its batch id. The change log is laid
out by a hash bucket of the series, so the batch reads only the buckets it touched (at most 64 bucket ids reach the
driver). The feature table is the newest version of each row over all batches; :func:`compact_features` writes it as a
snapshot, so that later reads skip the batches before it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import series
from shelfcast.operators.current import SALES_KEY, SERIES, latest_per_key
from shelfcast.streaming.feeds import (
    BATCH,
    QUARANTINE,
    current_table,
    last_batch,
    latest_snapshot,
    read_feed,
    read_log,
    run_stream,
    save_snapshot,
    series_bucket,
    split_batch,
    write_batch,
    write_changes,
)

FEATURES = "features"
COMPACTED = "features_compacted"


def daily_unit_features(current: DataFrame) -> DataFrame:
    """Per series ordered by date: units sold as DOUBLE, the previous row's value and a 7-row trailing mean."""
    w = series.series_window(SERIES, ("date",))
    exprs = series.lag_exprs(w, "units_sold", (1,), name="lag_{k}")
    exprs.update(series.rolling_exprs(w, "units_sold", (7,), ("mean",), name="{s}_{n}"))
    return current.select("store_id", "product_id", "date", F.col("units_sold").cast("double").alias("units_sold"),
                          *[c.alias(n) for n, c in exprs.items()])


def maintain_features(spark: SparkSession, source: str, target: str, schema: T.StructType,
                      build: Callable[[DataFrame], DataFrame] = daily_unit_features, file_glob: str | None = None,
                      checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Stream the feed, keep the change log current and refresh the features of every touched series."""
    checkpoint = checkpoint or os.path.join(target, "_checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_batch(batch)
        write_changes(good, target, batch_id)
        write_batch(bad, os.path.join(target, QUARANTINE), batch_id)
        touched = good.select(*SERIES).distinct()
        buckets = [r[0] for r in touched.select(series_bucket().alias("b")).distinct().collect()]
        cur = current_table(spark, target, schema, buckets=buckets)
        cond = None
        for k in SERIES:
            term = cur[k].eqNullSafe(touched[k])
            cond = term if cond is None else cond & term
        affected = cur.join(touched, cond, "left_semi")
        write_batch(build(affected), os.path.join(target, FEATURES), batch_id)

    return run_stream(read_feed(spark, source, schema, file_glob, max_files_per_trigger), handle, checkpoint,
                      available_now)


def feature_table(spark: SparkSession, target: str, schema: T.StructType,
                  build: Callable[[DataFrame], DataFrame] = daily_unit_features) -> DataFrame:
    """The newest computed version of every row's features; an empty table before the first batch."""
    shape = build(current_table(spark, target, schema)).schema
    snapshot, upto = latest_snapshot(spark, os.path.join(target, COMPACTED), shape)
    rows = read_log(spark, os.path.join(target, FEATURES), shape, after=upto)
    if snapshot is not None:
        rows = rows.unionByName(snapshot.withColumn(BATCH, F.lit(upto).cast("long")))
    return latest_per_key(rows, list(SALES_KEY), BATCH).drop(BATCH)


def compact_features(spark: SparkSession, target: str, schema: T.StructType,
                     build: Callable[[DataFrame], DataFrame] = daily_unit_features) -> str:
    """Write the feature table as a snapshot, from which later reads start; returns its folder."""
    upto = last_batch(spark, os.path.join(target, FEATURES))
    return save_snapshot(spark, feature_table(spark, target, schema, build), os.path.join(target, COMPACTED), upto)
