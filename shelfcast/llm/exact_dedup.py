"""Exact deduplication that no group of copies can overload.

Each map task first combines its own copies. Rows of one text are then spread over ``salts`` cells, each cell picks
a winner, and the winners of a text are compared across its cells. Digests only decide which rows can have a copy;
whether texts are equal is always decided by comparing them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_corpus, with_group_totals
from shelfcast.session import Scratch


def exact_groups(docs: DataFrame, carry: list[str] | None = None, text: str = "text", id_col: str = "doc_id",
                 salts: int = 64) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts that it belongs to.

    Returns ``doc`` (a struct of the ``carry`` columns, all by default), ``keep_id``, ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the text, in hex). Of equal texts the row with the largest id stays; among rows that also
    share the id, any one. A null text equals the empty text, and a null id ranks below all others. An empty table
    gives an empty result. Columns of ``docs`` may have any name.
    """
    scratch = Scratch(docs.sparkSession, "exact-groups")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.col(id_col).alias("id"), body.alias("body"), F.sha2(body, 256).alias("digest"),
                       F.pmod(F.xxhash64(id_col), F.lit(salts)).alias("salt"))
    rows = with_group_totals(rows, ["digest"], {"n": ("count(1)", "sum")}, where="n > 1", how="left")
    rows = scratch.table(rows.select("doc", "id", "digest", "salt", F.monotonically_increasing_id().alias("row"),
                                     F.when(F.col("n").isNotNull(), F.col("body")).alias("body")), "rows")

    copies = with_group_totals(rows.where("body IS NOT NULL"), ["digest", "body"],
                               {"best": ("max(struct(id, row))", "max"), "group_size": ("count(1)", "sum")})
    grouped = copies.select("doc", F.col("best.id").alias("keep_id"), "group_size",
                            (F.col("row") == F.col("best.row")).alias("kept"), "digest")
    alone = rows.where("body IS NULL").select("doc", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                              F.lit(True).alias("kept"), "digest")
    return grouped.unionByName(alone)


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text."""
    return exact_groups(docs).where("kept").select("doc.*")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays and how many copies there are."""
    groups = exact_groups(read_corpus(spark, folder), carry=["doc_id"])
    return groups.select("doc.doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
