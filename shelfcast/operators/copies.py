"""Collapse exact repeats into counted rows, and expand them again after the work is done.

Order-based operations (fills, frames) give identical rows identical results, so they can run over distinct rows
with a copy count instead of over every repeat. Collapsing is a grouping on all columns with map-side combining,
so a row repeated a very large number of times costs one row per map task in the shuffle. Expanding a large group
is split into chunks that are spread over tasks before the rows are generated, so no single task emits a hot group
on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPIES = "__copies"
CHUNK = "__chunk"


def collapse_copies(df: DataFrame) -> DataFrame:
    """Distinct rows with a ``__copies`` count (NULL equals NULL; NaN should already be NULL)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, chunk_rows: int = 1_000_000) -> DataFrame:
    """Each row repeated ``__copies`` times, the count column dropped.

    A row first becomes one row for each ``chunk_rows`` copies. These few rows are spread over all tasks by a shuffle, and
    each task generates the copies of its own.
    """
    cols = [c for c in df.columns if c != COPIES]
    chunked = df.withColumn(CHUNK, F.explode(F.sequence(F.lit(0), F.floor((F.col(COPIES) - 1) / chunk_rows))))
    chunked = chunked.withColumn(
        COPIES, F.least(F.lit(chunk_rows).cast("long"), F.col(COPIES) - F.col(CHUNK) * F.lit(chunk_rows)))
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunked.repartition(tasks, *[F.col(f"`{c}`") for c in cols], F.col(CHUNK)).drop(CHUNK)
    return spread.withColumn("__i", F.explode(F.sequence(F.lit(1), F.col(COPIES).cast("int")))).select(*cols)
