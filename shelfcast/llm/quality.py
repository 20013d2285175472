"""Quality and toxicity of texts: a text classifier's evidence, combined with what its site is like.

A classifier of word and shape features judges each text. Its verdicts are averaged for each host and for each path of
a host, and every average is shrunk towards the level above it: a path's towards its host's, a host's towards the whole
corpus. How strongly is estimated from how much sites differ (empirical Bayes), so a site with few texts adds little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shelfcast.llm.tables import read_corpus
from shelfcast.llm.text_arrays import blocks, flat, word_hashes
from shelfcast.session import Scratch

#: Labelled texts that the classifier is fitted on, at most.
SAMPLE = 20_000

#: Hashes of words that can become features, and how many do for each target.
BUCKETS, SELECTED = 1 << 18, 300

#: Shares of characters in a text that serve as features.
SHAPES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*", b"|", b"!", b"\n", b" "]

TARGETS = ("low_quality", "toxic")


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shape features of each text, and the (text, word bucket) pairs that occur, each once."""
    data, offsets = flat(texts)
    length = np.diff(offsets)
    text = np.repeat(np.arange(len(length)), length)
    kind = np.zeros(256, dtype=np.int64)
    for i, characters in enumerate(SHAPES):
        kind[list(characters)] = i + 1
    width = len(SHAPES) + 1
    shares = np.bincount(text * width + kind[data], minlength=len(length) * width).reshape(-1, width)[:, 1:] / np.maximum(length, 1)[:, None]
    words, bounds = word_hashes(texts)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    pairs, times = np.unique(owner * BUCKETS + (words % BUCKETS).astype(np.int64), return_counts=True)
    again = 1 - np.bincount(pairs // BUCKETS, minlength=len(count)) / np.maximum(count, 1)  # the share of repeated words
    shape = np.column_stack([np.sqrt(shares), again, np.log1p(count) / 10, length / np.maximum(count, 1) / 10])
    return shape, pairs // BUCKETS, pairs % BUCKETS


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method; the last one is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + np.diag(penalty), x.T @ (y - p) - penalty * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return weights


class TextClassifier:
    """A logistic model over shape features and the words that best tell the classes apart."""

    def __init__(self, shape: np.ndarray, owner: np.ndarray, bucket: np.ndarray, y: np.ndarray):
        positive, seen = np.bincount(bucket, y[owner], BUCKETS), np.bincount(bucket, minlength=BUCKETS)
        expected = seen * y.mean()
        surprise = np.where(seen >= 5, (positive - expected) / np.sqrt(expected * (1 - y.mean()) + 1), 0)
        chosen = np.argsort(-np.abs(surprise), kind="stable")[:SELECTED]
        self.column = np.full(BUCKETS, -1, dtype=np.int32)
        self.column[chosen] = np.arange(len(chosen))
        self.centre, self.spread = shape.mean(axis=0), shape.std(axis=0) + 1e-6
        self.weights = fit_logistic(self._matrix(shape, owner, bucket), y)

    def _matrix(self, shape: np.ndarray, owner: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        words, column = np.zeros((len(shape), SELECTED)), self.column[bucket]
        words[owner[column >= 0], column[column >= 0]] = 1
        return np.column_stack([(shape - self.centre) / self.spread, words])

    def log_odds(self, shape: np.ndarray, owner: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return np.clip(self._matrix(shape, owner, bucket) @ self.weights[:-1] + self.weights[-1], -12, 12)


def fit_classifiers(texts: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> list[TextClassifier | None]:
    """A classifier for each of ``TARGETS``, fitted on the texts of at most ``sample`` labelled ids.

    ``texts`` has ``id`` and ``text``, ``labels`` has ``id`` and the targets. The ids with the smallest hashes are
    taken, so the choice does not depend on order. A target with fewer than two examples of either class has no
    classifier.
    """
    chosen = labels.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    chosen = texts.join(F.broadcast(chosen), "id")  # bounded by the sample

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                shape, owner, bucket = text_features(block.column("text"))
                ends = np.searchsorted(owner, np.arange(len(shape) + 1)).astype(np.int32)
                shapes = pa.ListArray.from_arrays(np.arange(len(shape) + 1, dtype=np.int32) * shape.shape[1], shape.ravel())
                yield pa.RecordBatch.from_arrays([shapes, pa.ListArray.from_arrays(ends, bucket.astype(np.int32)),
                                                  *[block.column(t) for t in TARGETS]], ["shape", "words", *TARGETS])

    table = chosen.select("text", *[F.col(t).cast("double") for t in TARGETS]).mapInArrow(
        features, "shape array<double>, words array<int>, low_quality double, toxic double").toArrow()
    if not table.num_rows:
        return [None, None]
    words, shape = table["words"].combine_chunks(), table["shape"].combine_chunks()
    shape = shape.flatten().to_numpy().reshape(table.num_rows, -1)
    owner = np.repeat(np.arange(table.num_rows), words.value_lengths().to_numpy())
    found = []
    for target in TARGETS:
        y = table[target].to_numpy()
        found.append(TextClassifier(shape, owner, words.flatten().to_numpy(), y) if 2 <= y.sum() <= len(y) - 2 else None)
    return found


def log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-5)), F.lit(1 - 1e-5))
    return F.log(p / (1 - p))


def site_priors(scored: DataFrame, scratch: Scratch) -> DataFrame:
    """For each (host, path), the shrunken rate of each target, and the corpus-wide rates it is compared with."""
    paths = scratch.table(scored.groupBy("host", "path").agg(F.count("*").alias("n"), *[F.sum(f"p_{t}").alias(t) for t in TARGETS]), "paths")
    hosts = scratch.table(paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", *TARGETS)]), "hosts")

    def strength(sites: DataFrame) -> list[tuple[float, float]]:
        """The corpus-wide rate, and how many texts the level above counts for: few if the sites differ much."""
        total = sites.agg(*[F.sum(c).alias(c) for c in ("n", *TARGETS)]).first()
        rates = [(total[t] or 0) / max(total["n"] or 0, 1) for t in TARGETS]
        spread = sites.agg(F.sum(F.col("n") * F.col("n")).alias("nn"), F.count("*").alias("k"),
                           *[F.sum(F.col("n") * F.pow(F.col(t) / F.col("n") - m, F.lit(2.0))).alias(t) for t, m in zip(TARGETS, rates)]).first()
        found = []
        for target, m in zip(TARGETS, rates):
            n, noise = max(total["n"] or 0, 1), m * (1 - m)
            between = ((spread[target] or 0) - (spread["k"] - 1) * noise) / max(n - (spread["nn"] or 0) / n, 1)
            found.append((m, float(np.clip(noise / max(between, 1e-9) - 1, 5, 1e6))))
        return found

    of_host, of_path = strength(hosts), strength(paths)
    shrunk = hosts.select("host", *[((F.col(t) + m * s) / (F.col("n") + s)).alias(f"host_{t}") for t, (m, s) in zip(TARGETS, of_host)])
    joined = paths.join(shrunk, paths["host"].eqNullSafe(shrunk["host"])).drop(shrunk["host"])
    return scratch.table(joined.select(
        "host", "path", *[((F.col(t) + F.col(f"host_{t}") * s) / (F.col("n") + s)).alias(f"site_{t}") for t, (_, s) in zip(TARGETS, of_path)],
        *[F.lit(m).alias(f"corpus_{t}") for t, (m, _) in zip(TARGETS, of_host)]), "sites")


def judge(docs: DataFrame, labels: DataFrame, carry: list[str] | None = None, host: str = "source", path: str = "lang",
          text: str = "text", id_col: str = "doc_id", sample: int = SAMPLE) -> DataFrame:
    """Every row of ``docs`` with the chance that it is of low quality or toxic.

    ``labels`` has ``doc_id``, ``quality`` (1 is good) and ``toxic``. Returns ``doc`` (a struct of the ``carry``
    columns, all by default), ``site_low_quality`` and ``site_toxic`` (the rates of its site), ``low_quality`` and
    ``toxic`` (the chances, from 0 to 1) and ``kept`` (both are at most a half). Null and empty texts are judged by
    their shape and site, and null hosts and paths are sites like others. A target without labels has a chance of 0.5
    everywhere. Repeated rows get equal results; an empty table gives an empty result. Columns may have any name.
    """
    scratch = Scratch(docs.sparkSession, "quality")
    known = labels.select(F.col("doc_id").alias("id"), (1 - F.col("quality")).alias("low_quality"), "toxic")
    models = fit_classifiers(docs.select(F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text")), known, sample)
    chances = [f"p_{t}" for t in TARGETS]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch):
                found = text_features(block.column("text"))
                odds = [m.log_odds(*found) if m else np.zeros(block.num_rows) for m in models]
                yield pa.RecordBatch.from_arrays([*[block.column(c) for c in ("doc", "host", "path")],
                                                  *[pa.array(1 / (1 + np.exp(-o))) for o in odds]], ["doc", "host", "path", *chances])

    def scored(columns: list[str]) -> DataFrame:
        """The texts' own chances. Scoring again for the sites costs less than keeping a copy of the corpus."""
        rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), F.col(host).cast("string").alias("host"),
                           F.col(path).cast("string").alias("path"), F.col(text).alias("text"))
        schema = StructType([*rows.schema.fields[:3], *[StructField(c, DoubleType()) for c in chances]])
        return rows.mapInArrow(score, schema)

    sites = site_priors(scored([id_col]), scratch)
    rows = scored(carry or docs.columns)
    rows = rows.join(sites, rows["host"].eqNullSafe(sites["host"]) & rows["path"].eqNullSafe(sites["path"]))
    combined = lambda t: 1 / (1 + F.exp(-(log_odds(F.col(f"p_{t}")) + log_odds(F.col(f"site_{t}")) - log_odds(F.col(f"corpus_{t}")))))
    return (rows.select("doc", *[f"site_{t}" for t in TARGETS], *[combined(t).alias(t) for t in TARGETS])
            .withColumn("kept", (F.col("low_quality") <= 0.5) & (F.col("toxic") <= 0.5)))


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts that are more likely than not of low quality or toxic."""
    return judge(docs, labels).where("kept").select("doc.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the chances that it is of low quality or toxic, those of its site, and whether to keep it."""
    found = judge(read_corpus(spark, folder), read_corpus(spark, folder, "labels"), carry=["doc_id"])
    return found.select("doc.doc_id", *found.columns[1:])
