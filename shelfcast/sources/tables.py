"""Readers for the raw tables.

Parquet inputs are read with their declared schema, so a drifted file fails at read time instead of changing types
downstream. CSV inputs are read as text and typed afterwards (:mod:`shelfcast.sources.cells`), because the CSV reader
accepts only one NULL token and a stray ``NA`` would otherwise turn a numeric column into text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.cells import BROKEN, present, typed_cells
from shelfcast.sources.schemas import RAW_SCHEMAS

def table_path(folder: str, name: str, extension: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{extension}")


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema. A missing path raises."""
    schema = schema or RAW_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   multi_line: bool = False) -> DataFrame:
    """Read a CSV file with a header row; every missing-value token becomes NULL.

    With a schema, its columns are taken by name and typed, and the column ``misfit`` says which cells of a record do
    not fit (see :func:`~shelfcast.sources.cells.typed_cells`). Without one, each column gets the narrowest of BIGINT,
    DOUBLE and STRING that all its non-missing values fit, chosen in a single counting pass over the file.
    ``multi_line`` allows line breaks in quoted text; such a file is read by one task, so deliver a large table in parts.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
    names = reader.csv(path).columns
    if schema is not None:
        text = T.StructType([T.StructField(c, T.StringType()) for c in [*names, BROKEN]])
        return typed_cells(reader.schema(text).option("columnNameOfCorruptRecord", BROKEN).csv(path), schema)
    raw = reader.option("mode", "FAILFAST").csv(path)
    cleaned = raw.select(*[present(F.col(f"`{c}`")).alias(c) for c in raw.columns])
    probes = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        probes.append(F.count_if(col.isNotNull() & col.try_cast("bigint").isNull()).alias(f"{c}__notlong"))
        probes.append(F.count_if(col.isNotNull() & col.try_cast("double").isNull()).alias(f"{c}__notdouble"))
    counts = cleaned.agg(*probes).first() if probes else None
    out = []
    for c in cleaned.columns:
        col = F.col(f"`{c}`")
        if counts[f"{c}__notlong"] == 0:
            out.append(col.cast("bigint").alias(c))
        elif counts[f"{c}__notdouble"] == 0:
            out.append(col.cast("double").alias(c))
        else:
            out.append(col.alias(c))
    return cleaned.select(*out)
