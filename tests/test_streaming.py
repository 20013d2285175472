"""Streaming jobs over feed files that arrive in several drops, with stops, restarts and a late correction."""

import os
import tempfile

from pyspark.sql import functions as F

from shelfcast.operators.current import current_sales
from shelfcast.plans import streams
from shelfcast.sources.schemas import RAW_SCHEMAS
from shelfcast.streaming.features import compact_features, daily_unit_features, feature_table, maintain_features
from shelfcast.streaming.feeds import compact, current_table, ingest_feed
from shelfcast.streaming.monitor import monitor_feed, quality_counts

SALES = RAW_SCHEMAS["store_product_daily"]


def _drops(spark, odd):
    """The odd sales table cut into three drops by load time, the last one also repeating a slice of the first."""
    raw = spark.read.schema(SALES).parquet(os.path.join(odd, "store_product_daily.parquet"))
    ts = raw.select(F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("t"))
    a, b = ts.approxQuantile("t", [0.4, 0.8], 0.0)
    t = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    first = raw.where(t <= a)
    second = raw.where((t > a) & (t <= b))
    third = raw.where(t > b).unionByName(first.limit(50))
    return raw, [first, second, third]


def _write_drop(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"drop{i}"))
    part = [n for n in os.listdir(os.path.join(folder, f"drop{i}")) if n.endswith(".parquet")][0]
    os.rename(os.path.join(folder, f"drop{i}", part), os.path.join(folder, f"store_product_daily-{i}.parquet"))


def _key(r):
    return tuple("" if v is None else str(v) for v in r)


def test_ingest_resumes_without_loss_or_double_counting(spark, odd):
    raw, drops = _drops(spark, odd)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="target-", dir="/tmp")
    for i, drop in enumerate(drops):
        _write_drop(drop, landing, i)
        ingest_feed(spark, landing, target, SALES, "store_product_daily*.parquet").awaitTermination()
        if i == 1:
            compact(spark, target, SALES)
    got = current_table(spark, target, SALES)
    want = current_sales(raw)
    assert sorted(map(_key, got.collect())) == sorted(map(_key, want.select(*got.columns).collect()))
    quarantined = spark.read.parquet(os.path.join(target, "quarantine")).count()
    bad = sum(d.where(~F.coalesce(F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                                  & F.try_to_date("date", "yyyy-MM-dd").isNotNull(), F.lit(False))).count()
              for d in drops)
    assert quarantined == bad


def test_features_follow_late_rows(spark, odd):
    raw, drops = _drops(spark, odd)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="target-", dir="/tmp")
    for i, drop in enumerate(drops):
        _write_drop(drop, landing, i)
        maintain_features(spark, landing, target, SALES, file_glob="store_product_daily*.parquet").awaitTermination()
        if i == 1:
            compact_features(spark, target, SALES)
    got = feature_table(spark, target, SALES)
    want = daily_unit_features(current_sales(raw))
    g = {(r[0], r[1], r[2]): r for r in got.collect()}
    w = {(r[0], r[1], r[2]): r for r in want.collect()}
    assert g.keys() == w.keys()
    for k, r in w.items():
        for c in ("units_sold", "lag_1", "mean_7"):
            a, b = g[k][c], r[c]
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_quality_monitor_counts_repeats_across_drops(spark, odd):
    raw, drops = _drops(spark, odd)
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    target = tempfile.mkdtemp(prefix="target-", dir="/tmp")
    for i, drop in enumerate(drops):
        _write_drop(drop, landing, i)
        monitor_feed(spark, landing, target, SALES, "store_product_daily*.parquet").awaitTermination()
    out = {r["column_name"]: r for r in quality_counts(spark, target, SALES).collect()}
    everything = drops[0].unionByName(drops[1]).unionByName(drops[2])
    n = everything.count()
    repeats = n - everything.distinct().count()
    assert {r["rows_seen"] for r in out.values()} == {n}
    assert {r["repeated_rows"] for r in out.values()} == {repeats}
    assert out["units_sold"]["missing"] == everything.where(F.col("units_sold").isNull()).count()
    assert out["revenue"]["missing"] == everything.where(F.col("revenue").isNull() | F.isnan("revenue")).count()


def test_tables_stored_as_folders_stream_like_files(spark, odd):
    folder = tempfile.mkdtemp(prefix="parts-", dir="/tmp")
    raw = spark.read.schema(SALES).parquet(os.path.join(odd, "store_product_daily.parquet"))
    raw.repartition(3).write.parquet(os.path.join(folder, "store_product_daily.parquet"))
    for job in (streams.ingest_daily_sales_stream, streams.stream_daily_features, streams.stream_quality_monitor):
        got, want = job(spark, folder), job(spark, odd)
        assert got.count() > 0
        assert sorted(map(_key, got.collect())) == sorted(map(_key, want.select(*got.columns).collect()))


def test_interrupted_and_repeated_snapshots_stay_readable(spark, odd):
    target = tempfile.mkdtemp(prefix="target-", dir="/tmp")
    ingest_feed(spark, odd, target, SALES, "store_product_daily*.parquet").awaitTermination()
    rows = current_table(spark, target, SALES).count()
    os.makedirs(os.path.join(target, "snapshot-0-1"))  # what an interrupted snapshot leaves behind
    assert current_table(spark, target, SALES).count() == rows
    compact(spark, target, SALES)
    compact(spark, target, SALES)
    assert current_table(spark, target, SALES).count() == rows
