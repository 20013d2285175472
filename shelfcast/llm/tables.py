"""Reading the corpus tables and the column helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A run of these characters is a word: digits, letters and everything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only. ``lower`` does the same, and faster, where every character is one byte."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """The words of a text in order, A to Z lower-cased; null has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def with_group_totals(rows: DataFrame, keys: list[str], totals: dict[str, tuple[str, str | Callable[[str], Column]]], where: str = "true",
                      how: str = "inner") -> DataFrame:
    """``rows`` with aggregates of the group that each belongs to, however large a group is.

    ``rows`` have a column ``salt`` that splits a group into cells. Each total is an aggregate over a cell and the
    function that merges cells. A task gets the rows of one cell, or one row for each cell of a group. ``where``
    selects groups by their totals.
    """
    group = Window.partitionBy(*keys)
    cells = (rows.groupBy(*keys, "salt").agg(*[F.expr(cell).alias(name) for name, (cell, _) in totals.items()])
             .select(*keys, "salt", *[(merge if callable(merge) else getattr(F, merge))(name).over(group).alias(name) for name, (_, merge) in totals.items()]))
    return rows.join(cells.where(where), [*keys, "salt"], how)
