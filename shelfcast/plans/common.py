"""Helpers shared by the jobs: reading inputs and publishing outputs."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from shelfcast.session import Scratch, new_output_dir
from shelfcast.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw input table with its declared schema."""
    return read_table(spark, data_dir, name)


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or new_output_dir(spark, job)


def publish(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and return the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def publish_as(df: DataFrame, folder: str, name: str) -> DataFrame:
    return publish(df, os.path.join(folder, name))


def read_versions(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All finished versions of a table (``folder/version=<n>``) with their number; without any, an empty table."""
    schema = StructType([*schema.fields, StructField("version", LongType())])
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def materialized(df: DataFrame, name: str = "stage") -> DataFrame:
    """``df`` written once as a Parquet table in the shared folder and read back.

    For inputs that several jobs read (fit statistics, then apply them): an expensive lineage such as a dedup
    shuffle runs once, a lost executor later re-reads files instead of rerunning it, and each later pass reads only
    the columns it needs. The copy is deleted when the application ends.
    """
    return Scratch(df.sparkSession, name).table(df, "table")
