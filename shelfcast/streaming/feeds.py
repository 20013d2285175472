"""Streaming ingestion of the daily feeds into current tables.

New input files are read as a stream with a declared schema. Every micro-batch is split into loadable rows (valid
ISO date) and quarantined rows (NULL or malformed date text), and each part is written to a folder named after the
batch id in overwrite mode. Structured Streaming records a batch's input offsets in the checkpoint before running
it and replays the same batch id with the same input after a failure, so a replay rewrites the same folders: no row
is lost or counted twice across stops and restarts.

The loaded rows form a change log. The *current* table is the log reduced to the latest ``loaded_at`` per key: a late row
or a correction wins whenever it arrives, and an exact repeat changes nothing. Of two rows with the same ``loaded_at``,
the one from the later batch wins. Reading the current table is one pass over the log; :func:`compact` writes that
reduction as a snapshot so later reads start from it plus the batches that came after.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.dates import is_iso_date_text, parse_iso_date
from shelfcast.functions.values import nan_to_null_all
from shelfcast.operators.current import SALES_KEY, latest_per_key

BATCH = "batch_id"
CHANGES = "changes"
QUARANTINE = "quarantine"
SNAPSHOTS = "snapshots"
BUCKET = "series_bucket"
SERIES_BUCKETS = 64

# The list of finished snapshots: the last batch that one covers, when it was written, and its folder.
SNAPSHOT_LIST = T.StructType([T.StructField("upto", T.LongType()), T.StructField("written", T.LongType()),
                              T.StructField("folder", T.StringType())])


def series_bucket(columns: Sequence[str] = ("store_id", "product_id"), buckets: int = SERIES_BUCKETS):
    """A stable hash bucket of the series key; the change log is laid out by it so a reader can prune."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(buckets)).cast("int")


def read_feed(spark: SparkSession, source: str, schema: T.StructType, file_glob: str | None = None,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files landing in folder ``source`` as a stream, with the declared schema (streams do not
    infer). ``file_glob`` selects the feed by name when several feeds share a folder; what matches is a file or a folder
    of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(source, file_glob) if file_glob else source)


def split_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with the date parsed and NaN as NULL, quarantined rows unchanged with a reason)."""
    ok = F.coalesce(is_iso_date_text("date"), F.lit(False))
    good = nan_to_null_all(batch.where(ok).withColumn("date", parse_iso_date("date")))
    reason = F.when(F.col("date").isNull(), F.lit("missing date")).otherwise(F.lit("invalid date text"))
    bad = batch.where(~ok).withColumn("reason", reason)
    return good, bad


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: str | None = None) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(os.path.join(folder, f"{BATCH}={batch_id}"))


def write_changes(good: DataFrame, target: str, batch_id: int) -> None:
    """Append one batch's loadable rows to the change log, laid out by series bucket.

    The batch is first clustered by bucket, so a small batch gets one file per bucket; adaptive execution splits a
    bucket that is too large for one task.
    """
    bucketed = good.withColumn(BUCKET, series_bucket())
    write_batch(bucketed.hint("rebalance", BUCKET), os.path.join(target, CHANGES), batch_id, BUCKET)


def _missing_path(error: AnalysisException) -> bool:
    condition = getattr(error, "getCondition", None) or getattr(error, "getErrorClass", None)
    return (condition() if condition else None) == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(error)


def read_log(spark: SparkSession, folder: str, schema: T.StructType | None = None,
             after: int | None = None, partitions: Sequence[T.StructField] = ()) -> DataFrame | None:
    """All batches written to ``folder`` with their ``batch_id`` (and any ``partitions`` columns below it); an empty
    table (or None without a schema) when nothing has been written yet. Works on any file system Spark reads, since
    it lists nothing itself."""
    try:
        reader = spark.read.schema(T.StructType(schema.fields + list(partitions) +
                                                [T.StructField(BATCH, T.LongType())])) \
            if schema is not None else spark.read
        log = reader.parquet(folder)
    except AnalysisException as error:
        if not _missing_path(error):
            raise
        if schema is None:
            return None
        empty = spark.createDataFrame([], T.StructType(schema.fields + list(partitions)))
        return empty.withColumn(BATCH, F.lit(None).cast("long"))
    log = log.withColumn(BATCH, F.col(BATCH).cast("long"))
    if after is not None:
        log = log.where(F.col(BATCH) > F.lit(after))
    return log


def latest_snapshot(spark: SparkSession, target: str, schema: T.StructType) -> tuple[DataFrame | None, int | None]:
    """The newest finished snapshot and the last batch it covers. A snapshot counts from when it stands in the list of
    snapshots, which is written last, so an interrupted one is never read."""
    listed = read_log(spark, os.path.join(target, SNAPSHOTS), SNAPSHOT_LIST)
    newest = listed.agg(F.max(F.struct("upto", "written", "folder")).alias("s")).first()["s"]
    if newest is None:
        return None, None
    return spark.read.schema(schema).parquet(os.path.join(target, newest["folder"])), newest["upto"]


def current_table(spark: SparkSession, target: str, schema: T.StructType, key: Sequence[str] = SALES_KEY,
                  version: str = "loaded_at", buckets: Sequence[int] | None = None) -> DataFrame:
    """The current rows: per key, the loaded row with the latest ``version`` over the snapshot and later batches.

    With ``buckets``, only the series in those hash buckets are read; the bucket filter prunes whole folders of
    the change log before any file is opened.
    """
    typed = T.StructType([T.StructField(f.name, T.DateType() if f.name == "date" else f.dataType, True)
                          for f in schema.fields])
    snapshot, upto = latest_snapshot(spark, target, typed)
    changes = read_log(spark, os.path.join(target, CHANGES), typed, after=upto,
                       partitions=[T.StructField(BUCKET, T.IntegerType())])
    if buckets is not None:
        changes = changes.where(F.col(BUCKET).isin(list(buckets)))
    changes = changes.drop(BUCKET)
    if snapshot is not None:
        snap = snapshot.select(*typed.names)
        if buckets is not None:
            snap = snap.where(series_bucket().isin(list(buckets)))
        changes = snap.withColumn(BATCH, F.lit(-1).cast("long")).unionByName(changes)
    return latest_per_key(changes, key, (version, BATCH)).drop(BATCH)


def last_batch(spark: SparkSession, folder: str) -> int:
    """The newest batch written to ``folder``, -1 before the first."""
    last = read_log(spark, folder, T.StructType([])).agg(F.max(BATCH)).first()[0]
    return -1 if last is None else int(last)


def save_snapshot(spark: SparkSession, table: DataFrame, target: str, upto: int) -> str:
    """Write ``table`` as the snapshot that covers every batch up to ``upto``; returns its folder. It is listed last, so
    that readers only find it whole."""
    run = time.time_ns()
    folder = f"snapshot-{upto}-{run}"
    table.write.parquet(os.path.join(target, folder))
    entry = spark.createDataFrame([(upto, run, folder)], SNAPSHOT_LIST).coalesce(1)
    write_batch(entry, os.path.join(target, SNAPSHOTS), run)
    return os.path.join(target, folder)


def compact(spark: SparkSession, target: str, schema: T.StructType, **current) -> str:
    """Write the current table as a snapshot covering every batch so far; returns its folder."""
    upto = last_batch(spark, os.path.join(target, CHANGES))
    return save_snapshot(spark, current_table(spark, target, schema, **current), target, upto)


def run_stream(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run ``handle`` on every micro-batch. With ``available_now`` the query processes what is there and stops."""
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def ingest_feed(spark: SparkSession, source: str, target: str, schema: T.StructType, file_glob: str | None = None,
                checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Stream the feed at ``source`` into the change log and quarantine under ``target``.

    Each output re-reads the batch's files (columnar, pruned) rather than caching the batch, which measured about
    twice as fast as building a cache per micro-batch.
    """
    checkpoint = checkpoint or os.path.join(target, "_checkpoint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_batch(batch)
        write_changes(good, target, batch_id)
        write_batch(bad, os.path.join(target, QUARANTINE), batch_id)

    return run_stream(read_feed(spark, source, schema, file_glob, max_files_per_trigger), handle, checkpoint,
                      available_now)
