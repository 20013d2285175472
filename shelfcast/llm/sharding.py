"""Sharding by vector bin packing: shards get equal bytes, with tokens and rows balanced alongside.

Groups of equal texts stay together. Packing is sequential, so what it packs is bounded: a group that holds a
noticeable share of the corpus is placed on its own, and all smaller groups are hashed into a fixed number of bundles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_corpus
from shelfcast.session import Scratch

#: What is balanced.
LOADS = ("size", "tokens", "rows")

#: Bundles of small groups. One group in 64 goes to the fine ones, which level the shards at the end.
COARSE, FINE = 4096, 4096


def pack(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each item, given each item's share of every total.

    Items are placed from large to small. Of the shards with enough bytes left (the first column), an item goes to
    the one where the dot product of its loads with the residual capacities is highest; if none has room, to the one
    with the most bytes left.
    """
    left = np.full((shards, loads.shape[1]), 1.0 / shards)
    placed = np.zeros(len(loads), dtype=np.int32)
    for item in np.argsort(-loads.max(axis=1), kind="stable"):
        need = loads[item]
        room = left[:, 0] >= need[0]
        at = int(np.argmax(np.where(room, left @ need, -np.inf))) if room.any() else int(np.argmax(left[:, 0]))
        left[at] -= need
        placed[item] = at
    return placed


def assign_shards(docs: DataFrame, shards: int = 16, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each row of ``docs``: its id (as ``id``), ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has none), and slots count from 0 without gaps in each
    shard. A group of equal texts is split only if it alone exceeds a shard's fair share. Null ids and repeated rows
    are placed like all others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    body = F.coalesce(F.col(text), F.lit(""))
    key = F.xxhash64("digest")
    facts = scratch.table(
        docs.select(F.col(id_col).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                    F.regexp_count(body, F.lit(r"\S+")).cast("long").alias("tokens"), F.crc32(body).alias("text_crc32"),
                    F.unhex(F.sha2(body, 256)).alias("digest"), F.spark_partition_id().alias("part"),
                    F.monotonically_increasing_id().alias("row"))
        .withColumn("bundle", F.when(F.pmod(key, F.lit(64)) == 0, COARSE + F.pmod(F.shiftright(key, 8), F.lit(FINE)))
                    .otherwise(F.pmod(F.shiftright(key, 8), F.lit(COARSE)))), "facts")

    groups = facts.groupBy("digest", "bundle").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                                   F.count("*").alias("rows"))
    groups = scratch.table(groups, "groups")
    total = groups.agg(*[F.sum(c).alias(c) for c in LOADS]).first()
    total = {c: max(total[c] or 0, 1) for c in LOADS}
    large = F.greatest(*[F.col(c) / total[c] for c in LOADS]) >= 1.0 / COARSE  # at most 3 * COARSE groups are
    alone = groups.where(large).collect()
    small = groups.where(~large).groupBy("bundle").agg(*[F.sum(c).alias(c) for c in LOADS]).collect()

    share = lambda r: np.array([r[c] / total[c] for c in LOADS])
    pieces = [int(np.ceil(4 * shards * share(r).max())) if share(r).max() > 1.0 / shards else 1 for r in alone]
    loads = [share(r) / n for r, n in zip(alone, pieces) for _ in range(n)] + [share(r) for r in small]
    placed = pack(np.array(loads).reshape(-1, len(LOADS)), shards).tolist()
    ends = np.cumsum(pieces, dtype=int).tolist()
    by_group = [(r["digest"], placed[e - n:e]) for r, n, e in zip(alone, pieces, ends)]
    by_bundle = [(r["bundle"], s) for r, s in zip(small, placed[sum(pieces):])]

    # Both tables are bounded by the number of bundles, so they can be broadcast at any corpus size.
    placed_rows = (facts.join(F.broadcast(spark.createDataFrame(by_group, "digest binary, pieces array<int>")), "digest", "left")
                   .join(F.broadcast(spark.createDataFrame(by_bundle, "bundle long, shard int")), "bundle", "left")
                   .select("id", "size", "text_crc32", "part", "row",
                           F.coalesce(F.get("pieces", F.pmod(F.xxhash64("row"), F.size("pieces")).cast("int")),
                                      F.col("shard")).alias("shard")))
    placed_rows = scratch.table(placed_rows, "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed_rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (placed_rows.withColumn("nth", F.row_number().over(within)).join(starts, ["shard", "part"])
            .select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of equal size in bytes."""
    return assign_shards(read_corpus(spark, folder)).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
