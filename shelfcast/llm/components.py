"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import Scratch


def between_labels(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` (a, b) with the labels of their ends instead of the ends, without those inside one label."""
    for end in ("a", "b"):
        links = links.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")), end)
    return links.select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).where("a <> b")


def join_components(labels: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``labels`` (node, label) after ``links`` (a, b) between nodes have joined components.

    A label is one of the nodes of its component, and ``labels`` have every node; before any link each is its own label.

    In each turn a label gives way to its first neighbour in a random order, if that comes before itself. Links are
    then between the labels that are left, and those inside one label are done. About half of a chain's labels go in
    each turn, so the number of turns grows with the logarithm of the longest chain; a star takes two.
    """
    links, turn = between_labels(links, labels), 0
    while True:
        first = F.when(F.xxhash64("a") < F.xxhash64("b"), F.col("a")).otherwise(F.col("b"))
        taken = scratch.table(links.select(F.explode(F.array("a", "b")).alias("node"), first.alias("first"))
                              .groupBy("node").agg(F.min_by("first", F.xxhash64("first")).alias("label")), f"taken-{turn}")
        labels = scratch.table(labels.join(taken.select(F.col("node").alias("label"), F.col("label").alias("next")), "label", "left")
                               .select("node", F.coalesce("next", "label").alias("label")), f"labels-{turn}")
        links = scratch.table(between_labels(links, taken), f"links-{turn}")
        scratch.drop(f"taken-{turn}", *([f"labels-{turn - 1}", f"links-{turn - 1}"] if turn else []))
        if links.isEmpty():
            return labels
        turn += 1
