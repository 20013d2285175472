"""Running data-quality counts of a feed as it streams in.

Every micro-batch writes two small tables under its batch id, so a replayed batch replaces its own: the number of rows
and of missing values per column, and a 128-bit digest of each distinct row. The report adds up the counts. Rows seen
minus distinct digests over all batches is the number of repeats, however far apart the copies arrive. The digests lie
in storage and are counted by an ordinary aggregation, so the stream keeps no state in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.values import is_missing
from shelfcast.streaming.feeds import read_feed, read_log, run_stream, write_batch

COUNTS = "counts"
DIGESTS = "digests"
DIGEST = T.StructType([T.StructField("high", T.LongType()), T.StructField("low", T.LongType())])


def _count_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("rows", T.LongType())] +
                        [T.StructField(f"missing_{i}", T.LongType()) for i, _ in enumerate(schema.fields)])


def row_digest(columns: list[str]) -> list[Column]:
    """Two hashes that together tell rows apart. NaN equals NaN and NULL equals NULL; hashing skips a NULL, so whether a
    value is there is hashed too."""
    values = [part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return [F.xxhash64(F.lit(name), *values).alias(name) for name in DIGEST.names]


def monitor_feed(spark: SparkSession, source: str, target: str, schema: T.StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Count the feed at ``source`` into ``target``. With ``available_now`` the query processes what is there and stops."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(is_missing(F.col(f"`{f.name}`"), f.dataType)).alias(f"missing_{i}")
            for i, f in enumerate(schema.fields)]
        write_batch(batch.agg(*aggs).coalesce(1), os.path.join(target, COUNTS), batch_id)
        write_batch(batch.select(*row_digest(schema.names)).distinct(), os.path.join(target, DIGESTS), batch_id)

    return run_stream(read_feed(spark, source, schema, file_glob, max_files_per_trigger), count_batch,
                      os.path.join(target, "_checkpoint"), available_now)


def quality_counts(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The running report: per column, rows seen, missing count and share, and the repeated-row count."""
    counts = read_log(spark, os.path.join(target, COUNTS), _count_schema(schema))
    totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _count_schema(schema).names]).first()
    distinct_rows = read_log(spark, os.path.join(target, DIGESTS), DIGEST).select(*DIGEST.names).distinct().count()
    rows = totals["rows"]
    out = [(f.name, rows, totals[f"missing_{i}"], (100.0 * totals[f"missing_{i}"] / rows) if rows else None,
            rows - distinct_rows) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(out, "column_name STRING, rows_seen BIGINT, missing BIGINT, missing_pct DOUBLE, "
                                      "repeated_rows BIGINT")
