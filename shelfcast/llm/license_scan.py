"""Licence detection with ordered signature rules, natively in Spark.

A text is checked against a rule only if the rule's keyword is among its words. Of overlapping detections, those
inside another one are dropped; of equal spans, the rule of the higher priority stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.license_rules import rules
from shelfcast.llm.tables import WORD, read_corpus
from shelfcast.session import Scratch

#: Phrases whose every occurrence is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

PHRASE_PATTERN = f" (?:{'|'.join(PHRASES)})(?= )"


def license_scan(docs: DataFrame, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the licence phrases and licences in its text.

    Returns ``doc`` (a struct of the ``carry`` columns, all by default), ``n_words``, ``phrases`` (each occurrence, in
    order), ``first_word`` and ``last_word`` (where the first and the last of them start, in words), and
    ``detections`` (label, weight, and start and end as characters of the normalised text). Null and empty texts have
    no words and no detections. Repeated rows are scanned one by one, and columns may have any name.
    """
    spark = docs.sparkSession
    signatures = spark.createDataFrame(rules(), "label string, keyword string, pattern string, weight double")
    keywords = sorted({r[1] for r in rules()} | {p.split()[-1] for p in PHRASES})
    spaces = lambda c: F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit("")))

    # Full lower-casing changes no character of the phrases and patterns that A to Z lower-casing leaves.
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                        F.monotonically_increasing_id().alias("row"),
                        F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(WORD), F.lit(0)).alias("words"))
            .select("doc", "row", F.size("words").cast("long").alias("n_words"),
                    F.array_intersect("words", F.array(*map(F.lit, keywords))).alias("keywords"), "words")
            .select("doc", "row", "n_words", "keywords",
                    F.when(F.size("keywords") > 0, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))).alias("norm"))
            .select("doc", "row", "n_words", "keywords", "norm",
                    F.regexp_extract_all("norm", F.lit(PHRASE_PATTERN), F.lit(0)).alias("phrases"),
                    F.split("norm", PHRASE_PATTERN, -1).alias("between")))
    after = spaces(F.element_at("between", -1)) - 1 + spaces(F.element_at("phrases", -1))
    rows = rows.select(
        "row", "keywords", "norm", "doc", "n_words",
        F.coalesce(F.transform("phrases", lambda p: F.trim(p)), F.array().cast("array<string>")).alias("phrases"),
        F.when(F.size("phrases") > 0, spaces(F.col("between")[0])).cast("long").alias("first_word"),
        F.when(F.size("phrases") > 0, F.col("n_words") - after).cast("long").alias("last_word"))
    head = F.struct("doc", "n_words", "phrases", "first_word", "last_word")

    # The empty keyword stands for the text itself and matches no rule.
    tried = (rows.select("row", head.alias("head"), "norm",
                         F.explode(F.concat(F.array(F.lit("")), F.coalesce("keywords", F.array().cast("array<string>")))).alias("keyword"))
             .join(F.broadcast(signatures), "keyword", "left")
             .select("row", F.when(F.col("keyword") == "", F.col("head")).alias("head"), "label", "weight",
                     F.regexp_extract_all("norm", F.concat(F.lit("(?<= )"), "pattern", F.lit("(?= )")), F.lit(0)).alias("matches"),
                     F.split("norm", F.concat(F.lit("(?<= )"), "pattern", F.lit("(?= )")), -1).alias("gaps"))
             .where("head IS NOT NULL OR size(matches) > 0"))
    tried = Scratch(spark, "license-scan").table(tried, "tried")

    nth = Window.partitionBy("row", "label", "pattern_id").orderBy("nth")
    spans = (tried.where("head IS NULL").withColumn("pattern_id", F.monotonically_increasing_id())
             .select("row", "label", "weight", "pattern_id", F.posexplode(F.arrays_zip("matches", "gaps")).alias("nth", "m"))
             .withColumn("end", F.sum(F.length("m.gaps") + F.coalesce(F.length("m.matches"), F.lit(0))).over(nth))
             .where("m.matches IS NOT NULL")
             .select("row", "label", "weight", (F.col("end") - F.length("m.matches")).alias("start"), "end"))
    wider_first = (Window.partitionBy("row").orderBy("start", F.desc("end"), F.desc("weight"), "label")
                   .rowsBetween(Window.unboundedPreceding, -1))
    kept = (spans.withColumn("reach", F.max("end").over(wider_first)).where("reach IS NULL OR reach < end")
            .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "label", "weight"))).alias("detections")))
    return (tried.where("head IS NOT NULL").select("row", "head.*").join(kept, "row", "left").drop("row")
            .withColumn("detections", F.coalesce("detections", F.array().cast(kept.schema["detections"].dataType))))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its licence phrases and all licence labels, with the confidence of the surest one."""
    found = license_scan(read_corpus(spark, folder), carry=["doc_id"])
    base = F.transform("phrases", lambda p: F.coalesce(*[F.when(p == k, F.lit(v)) for k, v in PHRASES.items()]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    surest = F.greatest(F.array_max(F.col("detections.weight")), F.when(F.size("phrases") > 0, 0.5), F.lit(0.0))
    return found.select("doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), "first_word", "last_word",
                        joined(base).alias("base_labels"), joined(F.concat(base, F.col("detections.label"))).alias("labels"),
                        surest.alias("score"))
