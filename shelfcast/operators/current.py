"""Latest-version-per-key selection and the "current" views of the daily feeds.

Both daily feeds deliver corrections as new rows that repeat the business key with a later ``loaded_at``, plus exact
repeats. The current view keeps, per key, the row with the greatest version.

The selection numbers the rows of each key from the newest and keeps the first. Rows are sorted and sent whole, and the sort
can spill. A grouping with ``max_by`` for every column would carry the version along with each of them, in memory and in the
shuffle. Where nothing else is asked for, Spark also selects in every map task before the shuffle, so that a key with very
many revisions costs one row per task.

The daily feeds repeat few rows, so sorting them where they are read would save little and take memory for a whole piece of the
file. Their rows are first brought together by series, in partitions of limited size, and sorted there once. Per-series windows
that follow need no shuffle of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import parse_iso_date
from shelfcast.functions.values import nan_to_null

SALES_KEY = ("store_id", "product_id", "date")
SERIES = ("store_id", "product_id")
PLACE = "__place"


def latest_per_key(df: DataFrame, key: Sequence[str], version: str | Sequence[str] | None) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version``. NULL key values form one group.

    Of several version columns, the later ones decide between rows that tie on the earlier. Rows that tie on (key, version) must
    be identical copies, since any of them may be kept; with ``version=None`` all rows of a key must be copies. Rows without a
    version do not count: a key that has no others is kept with NULL in all other columns. Column order is kept.
    """
    key = list(key)
    if version is None:
        others = [c for c in df.columns if c not in key]
        if not others:
            return df.select(*key).distinct().select(*df.columns)
        return df.groupBy(*key).agg(*[F.first(F.col(c)).alias(c) for c in others]).select(*df.columns)
    versions = [version] if isinstance(version, str) else list(version)
    newest = Window.partitionBy(*key).orderBy(*[F.desc_nulls_last(c) for c in versions])
    kept = df.withColumn(PLACE, F.row_number().over(newest)).where(F.col(PLACE) == 1)
    known = F.col(versions[0]).isNotNull()
    return kept.select(*[c if c in key or c == versions[0] else F.when(known, F.col(c)).alias(c) for c in df.columns])


def with_parsed_date(df: DataFrame, text_col: str = "date") -> DataFrame:
    """Replace the date text by the DATE it names (NULL when malformed), keeping the column position."""
    return df.withColumn(text_col, parse_iso_date(text_col))


def current_rows(raw: DataFrame, key: Sequence[str] = SALES_KEY, version: str = "loaded_at",
                 together: Sequence[str] = SERIES) -> DataFrame:
    """The current version of each keyed row of a feed whose dates are ISO text.

    Rows whose date text is not a valid ISO day are left out, NaN becomes NULL in floating columns, and per key the
    row with the latest ``version`` is kept. ``together`` are the columns of ``key`` by which rows are brought into one task:
    windows partitioned by them, or a join on them, need no further shuffle.
    """
    valid = raw.withColumn("date", parse_iso_date("date")).where(F.col("date").isNotNull())
    valid = valid.select(*[
        nan_to_null(f.name, f.dataType).alias(f.name) for f in valid.schema.fields
    ])
    return latest_per_key(valid.repartition(*together), key, version)


def current_sales(raw_sales: DataFrame, together: Sequence[str] = SERIES) -> DataFrame:
    """Current daily sales: valid dates, latest ``loaded_at`` per (store_id, product_id, date)."""
    return current_rows(raw_sales, together=together)


def current_stock(raw_stock: DataFrame, together: Sequence[str] = SERIES) -> DataFrame:
    """Current stock snapshots: valid dates, latest ``loaded_at`` per (store_id, product_id, date)."""
    return current_rows(raw_stock, together=together)


def latest_products(catalog: DataFrame) -> DataFrame:
    """The latest revision (greatest ``updated_at``) of each product, NaN prices as NULL."""
    cleaned = catalog.select(*[nan_to_null(f.name, f.dataType).alias(f.name) for f in catalog.schema.fields])
    return latest_per_key(cleaned, ["product_id"], "updated_at")


def distinct_weekly(raw_weekly: DataFrame) -> DataFrame:
    """Weekly sales with exact repeats once, date parsed, NaN sales as NULL.

    Rows that share (store, dept, date) are exact copies, so one row per key is kept, with map-side combining.
    """
    parsed = raw_weekly.withColumn("date", parse_iso_date("date")).withColumn(
        "weekly_sales", nan_to_null("weekly_sales"))
    return latest_per_key(parsed, ["store", "dept", "date"], None)


def merge_latest(current: DataFrame | None, updates: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Upsert ``updates`` into ``current``: per key, the row with the greatest version wins.

    The result does not depend on the order in which revisions arrive, on how they are batched, or on a batch being
    applied twice, because it is a function of the set of all revisions seen.
    """
    rows = updates if current is None else current.unionByName(updates)
    return latest_per_key(rows, key, version)
