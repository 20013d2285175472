"""Benchmark decontamination: find passages of evaluation items in training texts, natively in Spark.

Every run of ten consecutive words of an item is a window. The windows' hashes are looked up for every position of
every text, and a match counts only once its words have been compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_corpus, words_of
from shelfcast.session import Scratch

WINDOW = 10

#: Up to so many windows, each of some hundred bytes, are broadcast at once. More are looked up block by block.
BROADCAST_WINDOWS = 500_000


def _hashes(words: Column, length: int) -> Column:
    """The hash of each run of ``length`` words, in order."""
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - length),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, runs).otherwise(F.array().cast("array<bigint>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW, text: str = "text", id_col: str = "item_id") -> DataFrame:
    """Each distinct window: ``hash``, ``length``, ``run`` (its words) and ``items`` (the ids it occurs in).

    An item of fewer words is one window; an item without words has none.
    """
    words = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    runs = words.select("item", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - length + 1),
                                                      lambda i: F.slice("words", i, length))).alias("run"))
    hashed = F.coalesce(*[F.when(F.size("run") == n, F.xxhash64(*[F.get("run", F.lit(k)) for k in range(n)]))
                          for n in range(1, window + 1)])
    return (runs.groupBy("run").agg(F.collect_set("item").alias("items"))
            .select(hashed.alias("hash"), F.size("run").alias("length"), "run", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                  carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages in it.

    Returns ``doc`` (a struct of the ``carry`` columns, all by default), ``n_words``, ``spans`` (start and end of each
    matched window, in words), ``n_hit`` (words inside any of them) and ``items`` (ids of the items, as sorted
    strings). Null and empty texts have no words and no hits; so has every text if the benchmark is empty. Repeated
    rows are judged one by one, and columns may have any name.
    """
    scratch = Scratch(docs.sparkSession, "contamination")
    windows = scratch.table(item_windows(benchmark, window), "windows")
    sizes = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths, blocks = sorted(sizes), max(1, -(-sum(sizes.values()) // BROADCAST_WINDOWS))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.monotonically_increasing_id().alias("row"), words_of(F.col(text)).alias("words"))
    if blocks > 1:  # each block reads the rows anew, and they must keep their numbers
        rows = scratch.table(rows, "rows")
    # The hashes of all lengths stand one after another. The null at the end keeps texts without any match.
    places = (rows.withColumn("hashes", F.concat(*[_hashes(F.col("words"), n) for n in lengths],
                                                 F.array(F.lit(None).cast("bigint"))))
              # The outer form needs no filter for empty arrays, for which Spark would compute all hashes a second time.
              .select("doc", "row", "words", F.posexplode_outer("hashes").alias("at", "hash")))
    start, passed = F.lit(None).cast("int"), F.lit(0)
    for n in lengths:
        start = F.when(F.col("length") == n, F.col("at") - passed).otherwise(start)
        passed = passed + F.greatest(F.size("words") - n + 1, F.lit(0))

    def matches(block: int) -> DataFrame:
        """The texts' places that match a window of the block; with the first block also a row for each text."""
        own = F.broadcast(windows.where(F.pmod("hash", F.lit(blocks)) == block))
        last = F.col("hash").isNull()
        same = F.slice("words", F.col("start") + 1, F.col("length")) == F.col("run")
        return (places.join(own, "hash", "left").where(F.col("run").isNotNull() | (last & F.lit(block == 0)))
                .withColumn("start", start)
                .select("row", F.when(last, F.struct("doc", F.size("words").alias("n_words"))).alias("head"),
                        F.when(same, F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("span"),
                        F.when(same, F.col("items")).alias("items")))

    found = matches(0)
    for block in range(1, blocks):
        found = found.unionByName(matches(block))
    found = found.groupBy("row").agg(
        F.first("head", ignorenulls=True).alias("head"), F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items"))).cast("array<string>")).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, span: F.struct(
        (seen["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], seen["end"]))).alias("n"),
        F.greatest(seen["end"], span["end"]).alias("end")))["n"]
    return found.select("head.doc", F.col("head.n_words").cast("long").alias("n_words"), "spans",
                        covered.cast("long").alias("n_hit"), "items")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that hold a benchmark passage."""
    return contamination(docs, benchmark).where("n_hit = 0").select("doc.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how much of it repeats benchmark items, and which."""
    found = contamination(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"), carry=["doc_id"])
    return found.select("doc.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
