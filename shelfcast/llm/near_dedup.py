"""Near-duplicate detection by improved consistent weighted sampling over TF-IDF weighted word shingles.

A text is a weighted set of its runs of five words: the weight is how often the run occurs in it, times the mean
inverse document frequency of its words, scaled to 1 to 2. Two texts agree in one sample with the probability of their
weighted Jaccard similarity. Texts that agree in a whole band of samples are candidates, and candidates are compared
exactly.

Texts, not documents, are compared, so that copies cost nothing. Within a band's group every text is compared only to
the group's centre, the text that shares most bands with others: edited copies resemble their original more than each
other. Texts that this leaves without a link are grouped anew, a few times. The work so far is linear in the size of each
group.

Then all pairs of a group that no chain of links joins are looked at. In a group that is one large class and some outsiders,
these are the outsiders' pairs alone. A profile of each text, the weight of its shingles in 256
buckets, gives an upper limit of each similarity, and only pairs whose limit is high enough are compared exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import join_components
from shelfcast.llm.tables import read_corpus, with_group_totals
from shelfcast.llm.text_arrays import BLOCK, blocks, mix, shingles, word_hashes
from shelfcast.session import Scratch

SIMILARITY = 0.8

#: 16 bands of 4 samples find a pair of similarity 0.8 with a probability of 0.9998.
BANDS, ROWS = 16, 4

#: Document frequencies are counted for so many hashes of words.
BUCKETS = 1 << 16

#: Weights are told apart in so many steps from 1 to 2.
STEPS = 63

#: How often texts without a link are set against a new centre.
TURNS = 4

#: Buckets of a text's profile, and texts of a group whose profiles are set against each other in one step.
PROFILE, PART = 256, 1024


def _pool() -> np.ndarray:
    """Random numbers r, c and beta of the sampling scheme, as 1 / r, beta, r and ln c + r (beta - 1).

    Each shingle draws one of the columns for each sample.
    """
    random = np.random.default_rng(7)
    size = 1 << 16
    r, c, beta = random.gamma(2, 1, size), random.gamma(2, 1, size), random.random(size)
    return np.stack([1 / r, beta, r, np.log(c) + r * (beta - 1)]).astype(np.float32)


def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of the task hold a word of each bucket, and, as bucket -1, how many texts there are."""
    seen, texts = np.zeros(BUCKETS, dtype=np.int64), 0
    for batch in batches:
        for block in blocks(batch):
            words, bounds = word_hashes(block.column("text"))
            text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            seen += np.bincount(np.unique(text * BUCKETS + (words % BUCKETS).astype(np.int64)) % BUCKETS, minlength=BUCKETS)
            texts += block.num_rows
    there = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(there, -1)), pa.array(np.append(seen[there], texts))], ["bucket", "n"])


def word_weights(texts: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket of words, scaled to 1 to 2; a table of fixed size."""
    counts = texts.mapInArrow(document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    n = {r["bucket"]: r["n"] for r in counts}
    seen = np.ones(BUCKETS)
    for bucket, count in n.items():
        if bucket >= 0:
            seen[bucket] = count
    total = max(n.get(-1, 1), 2)
    return (1 + np.log(total / np.minimum(seen, total)) / np.log(total)).astype(np.float32)


def weighted_sets(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their keys (of the text's number, the hash and the weight), text and weight."""
    words, bounds = word_hashes(texts)
    hashes, text, value = shingles(words, bounds, idf[words % BUCKETS])
    step = np.rint((value - 1) * STEPS).astype(np.uint64)
    keys, count = np.unique(text.astype(np.uint64) << np.uint64(44) | (hashes >> np.uint64(26)) << np.uint64(6) | step, return_counts=True)
    return keys, (keys >> np.uint64(44)).astype(np.int64), count * (1 + (keys & np.uint64(STEPS)).astype(np.float32) / STEPS)


def sketch(texts: pa.Array, idf: np.ndarray, pool: np.ndarray) -> np.ndarray:
    """The band keys of each text. A text without words gets a band key of its own bytes' hash."""
    keys, text, weight = weighted_sets(texts, idf)
    shingle = mix(keys & np.uint64((1 << 44) - 1))
    log_weight = np.log(weight).astype(np.float32)
    present, first = np.unique(text, return_index=True)
    found = np.zeros((len(texts), BANDS), dtype=np.uint64)
    odd = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(np.append(first, len(keys)))
    for k in range(BANDS * ROWS if len(keys) else 0):
        drawn = (shingle * odd[k] >> np.uint64(48)).view(np.int64)  # wrapping is the fastest mode of take, and never needed
        t = np.floor(log_weight * np.take(pool[0], drawn, mode="wrap") + np.take(pool[1], drawn, mode="wrap"))
        log_a = np.take(pool[3], drawn, mode="wrap") - np.take(pool[2], drawn, mode="wrap") * t
        lowest = np.flatnonzero(log_a == np.repeat(np.minimum.reduceat(log_a, first), counts))
        lowest = lowest[np.unique(text[lowest], return_index=True)[1]]  # the first of ties, in the order of keys
        sample = mix(shingle[lowest] + t[lowest].astype(np.int64).astype(np.uint64))
        band = k // ROWS
        found[present, band] = mix(found[present, band] * np.uint64(31) + sample + np.uint64(band + 1))
    for i in np.setdiff1d(np.arange(len(texts)), present):
        found[i] = zlib.crc32((texts[i].as_py() or "").encode())
    return found


def similarities(left: pa.Array, right: pa.Array, idf: np.ndarray) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts; of texts without words, 1 if they are equal."""
    a, text_a, weight_a = weighted_sets(left, idf)
    b, text_b, weight_b = weighted_sets(right, idf)
    total = np.bincount(text_a, weight_a, len(left)) + np.bincount(text_b, weight_b, len(left))
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount(text_a[at_a], np.minimum(weight_a[at_a], weight_b[at_b]), len(left))
    equal = np.array([total[i] == 0 and left[i].as_py() == right[i].as_py() for i in range(len(left))], dtype=float)
    return np.where(total > 0, common / np.maximum(total - common, 1e-9), equal)


def profiles(batches: Iterator[pa.RecordBatch], idf: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The weight of each text's shingles in each bucket."""
    for batch in batches:
        for block in blocks(batch):
            keys, text, weight = weighted_sets(block.column("text"), idf)
            bucket = (keys >> np.uint64(6)).astype(np.int64) % PROFILE
            found = np.bincount(text * PROFILE + bucket, weight, block.num_rows * PROFILE).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(block.num_rows + 1, dtype=np.int32) * PROFILE, found)
            yield pa.RecordBatch.from_arrays([block.column("node"), lists], ["node", "profile"])


def likely_pairs(cell: pa.Table, similarity: float) -> pa.Table:
    """The pairs of two parts of a group, or of one part, that have different labels and may be similar enough."""
    cell = cell.combine_chunks()
    node, label, part = (cell.column(c).to_numpy() for c in ("node", "label", "part"))
    profile = cell.column("profile").combine_chunks().flatten().to_numpy().reshape(-1, PROFILE)
    total = profile.sum(axis=1)
    left, right, limits = [], [], []
    for i in range(len(node)):
        others = np.flatnonzero((label != label[i]) & (np.minimum(total, total[i]) >= (similarity - 1e-3) * np.maximum(total, total[i]))
                                & ((part > part[i]) | (part.min() == part.max()) & (node > node[i])))
        common = np.minimum(profile[others], profile[i]).sum(axis=1)
        limit = common / np.maximum(total[others] + total[i] - common, 1e-9)
        high = limit >= similarity - 1e-3  # sums of rounded weights
        left.append(np.full(high.sum(), node[i]))
        right.append(node[others[high]])
        limits.append(limit[high])
    return pa.table([np.concatenate(c) for c in (left, right, limits)], ["node", "centre", "limit"])


def pairs_apart(entries: DataFrame, profiled: DataFrame, similarity: float) -> DataFrame:
    """The pairs of texts in a common group (node, key, salt, label) that have different labels and may be similar
    enough, with the upper ``limit`` of their similarity. Groups of two are left out: their only pair has been compared.

    A group is cut into parts of its usual label, ``major``, and parts of all other texts. Parts of the usual label need no
    comparison with each other, so its texts are copied only for each part of the others. Labels are counted in salted
    cells first, so a task gets few rows of a group unless it has many labels, and then as many texts to compare.
    """
    group = Window.partitionBy("key")
    cells = (entries.groupBy("key", "label", "salt").agg(F.count("*").alias("n"))
             .withColumn("usual", F.struct(F.sum("n").over(Window.partitionBy("key", "label")).alias("n"), "label"))
             .select("key", "label", "salt", F.sum("n").over(group).alias("members"), F.max("usual").over(group).alias("usual"))
             .where("members > 2 AND usual.n < members")
             .select("key", "label", "salt", "members", F.col("usual.label").alias("major"), (F.col("members") - F.col("usual.n")).alias("others")))
    groups = entries.join(cells, ["key", "label", "salt"])
    parts, major_parts = ((1 + F.col(n) / PART).cast("int") for n in ("others", "members"))
    usual, number = F.col("label") == F.col("major"), F.xxhash64("node")
    part = F.when(usual, parts + F.pmod(number, major_parts)).otherwise(F.pmod(number, parts)).cast("int")
    cells = (groups.select("key", "node", "label", part.alias("part"), F.when(usual, parts).otherwise(parts + major_parts).alias("parts"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", "node", "label", "part", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b")))
    return (cells.join(profiled, "node").groupBy("key", "a", "b")
            .applyInArrow(lambda cell: likely_pairs(cell, similarity), "node long, centre long, limit float")
            .groupBy("node", "centre").agg(F.max("limit").alias("limit")))


def text_classes(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text", id_col: str = "doc_id",
                 scratch: Scratch | None = None) -> DataFrame:
    """Each distinct text's ``digest`` with its class: ``class_id`` (the smallest id of its documents), ``class_size``
    (documents), ``keep_id`` (the largest id of the text that stays), ``keep_text`` (whether it is this text) and ``links``
    (texts compared and found similar).

    Null equals the empty text. Null ids rank below all others; a class without any other has a null id.
    """
    scratch = scratch or Scratch(docs.sparkSession, "near-duplicates")
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), body.alias("text"), F.unhex(F.md5(body)).alias("digest"))
    idf, pool = word_weights(rows.select("text")), _pool()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=BLOCK // 4):  # small arrays stay in the processor's cache
                keys = sketch(block.column("text"), idf, pool).view(np.int64)
                bands = pa.ListArray.from_arrays(np.arange(len(keys) + 1, dtype=np.int32) * BANDS, keys.ravel())
                yield pa.RecordBatch.from_arrays([block.column("id"), block.column("digest"), bands], ["id", "digest", "bands"])

    id_type = rows.schema["id"].dataType.simpleString()
    nodes = scratch.table(
        rows.mapInArrow(sketched, f"id {id_type}, digest binary, bands array<long>")
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count("*").alias("copies"),
                               F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()), "nodes")

    entries = nodes.select("node", F.explode("bands").alias("key")).withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(64)))
    entries = with_group_totals(entries, ["key"], {"members": ("count(1)", "sum")}, where="members > 1")
    score = entries.groupBy("node").agg(F.sum("members").alias("score"))
    entries = scratch.table(entries.select("node", "key", "salt").join(score, "node"), "entries")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = similarities(block.column("text"), block.column("other"), idf) >= similarity
                yield pa.RecordBatch.from_arrays([block.column("node").filter(pa.array(found)), block.column("centre").filter(pa.array(found))], ["node", "centre"])

    # One document stands for each text that has a candidate, so no copies travel.
    wanted = entries.select("node").distinct().join(nodes, "node").select("node", "digest", F.col("last_id").alias("id"))
    texts = scratch.table(rows.join(wanted, (rows["digest"] == wanted["digest"]) & rows["id"].eqNullSafe(wanted["id"]))
                          .select("node", "text").dropDuplicates(["node"]), "texts")
    others = texts.select(F.col("node").alias("centre"), F.col("text").alias("other"))
    links, open_entries = None, entries
    for turn in range(TURNS):
        centred = with_group_totals(open_entries, ["key"], {"best": ("max(struct(score, node))", "max")})
        pairs = scratch.table(centred.select("node", F.col("best.node").alias("centre")).where("node <> centre").distinct(), f"pairs-{turn}")
        found = scratch.table(pairs.join(texts, "node").join(others, "centre").mapInArrow(compare, "node long, centre long"), f"links-{turn}")
        if found.isEmpty():
            break
        links = found if links is None else links.unionByName(found)
        linked = found.select(F.explode(F.array("node", "centre")).alias("node")).distinct()
        open_entries = scratch.table(open_entries.join(linked, "node", "left_anti"), f"open-{turn}")

    def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
        ends = links.select(F.col("node").alias("a"), F.col("centre").alias("b"))
        return join_components(labels, ends, Scratch(docs.sparkSession, "near-duplicate-labels"))

    # What is still apart: each text with its likeliest partner first, as that joins most classes, and then all the rest.
    labels = scratch.table(texts.select("node", F.col("node").alias("label")), "labels")
    if links is None:
        links = pairs.limit(0)
    else:
        labels = joined(labels, links)
    profiled = scratch.table(texts.mapInArrow(lambda batches: profiles(batches, idf), "node long, profile array<float>"), "profiles")
    apart = scratch.table(pairs_apart(entries.join(labels, "node"), profiled, similarity), "apart")
    likeliest = apart.groupBy("node").agg(F.max_by("centre", F.struct("limit", "centre")).alias("centre"))
    for turn, pairs in enumerate((likeliest, apart.select("node", "centre").join(likeliest, ["node", "centre"], "left_anti"))):
        own, other = (labels.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in ("node", "centre"))
        pairs = pairs.join(own, "node").join(other, "centre").where("node_label <> centre_label").select("node", "centre")
        found = scratch.table(pairs.join(texts, "node").join(others, "centre").mapInArrow(compare, "node long, centre long"), f"links-apart-{turn}")
        if not found.isEmpty():
            links = links.unionByName(found)
            labels = joined(labels, found)
    scratch.drop("texts", "entries", "profiles", "apart")

    degree = links.select(F.explode(F.array("node", "centre")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    labelled = (nodes.join(labels, "node", "left").join(degree, "node", "left")
                .withColumns({"label": F.coalesce("label", "node"), "links": F.coalesce("links", F.lit(0))}))
    labelled = labelled.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(64)))
    return scratch.table(
        with_group_totals(labelled, ["label"], {"class_id": ("min(first_id)", "min"), "class_size": ("sum(copies)", "sum"),
                                                "keep": ("max(struct(last_id, digest))", "max")})
        .select("digest", "class_id", "class_size", F.col("keep.last_id").alias("keep_id"),
                (F.col("digest") == F.col("keep.digest")).alias("keep_text"), "links"), "classes")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs``, as struct ``doc``, with the class of near-duplicates that it belongs to.

    Adds the row's ``id`` and the columns of ``text_classes``. Texts of fewer than five words are
    compared as one shingle, texts without words only with equal ones. An empty table gives an empty result. Columns
    of ``docs`` may have any name.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    classes = text_classes(docs, similarity, text, id_col, scratch)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                       F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("digest"))
    return rows.join(classes, "digest").select("doc", "id", "digest", "class_id", "class_size", "keep_id", "keep_text", "links")


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class of near-duplicates: that of the largest id, or any one of several equal rows."""
    found = near_duplicate_classes(docs, similarity).where("id <=> keep_id AND keep_text").dropDuplicates(["digest"])
    return found.select("doc.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, its class of near-duplicates, the document that stays, and its number of links."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    found = near_duplicate_classes(docs)
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", "links", "keep_id",
                        (F.col("id").eqNullSafe(F.col("keep_id")) & F.col("keep_text")).alias("kept"))
