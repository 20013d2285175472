"""Removal of passages of 200 bytes and more that occur anywhere else, by suffix arrays over many shards.

Comparing all shards with each other would not scale, so equal passages are first brought into one shard. The smallest
hash among the short strings in a window of 200 bytes is its anchor: equal windows have equal anchors. A run is a
stretch of text whose windows share an anchor. Runs with an anchor of their own cannot repeat, and equal runs repeat
as a whole; both are settled by counting. What remains is text around the edges of copied passages. Each distinct run
of it goes to the shard of its anchor, where a suffix array finds the windows that repeat.

An anchor with more different runs than a shard holds, such as a common line in changing surroundings, is not searched
in one place: its windows are grouped by fingerprints, which spreads them evenly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfcast.llm.suffixes import repeated_windows
from shelfcast.llm.tables import read_corpus, with_group_totals
from shelfcast.llm.text_arrays import blocks, flat, mix, powers
from shelfcast.session import Scratch

#: Bytes of a passage that counts as repeated, and of the strings that anchors are chosen from.
SIZE, ANCHOR = 200, 64

#: Bytes of text in a shard, and runs of one anchor that stay in one shard.
SHARD_BYTES, SHARD_RUNS = 4 << 20, 8000

#: Bytes between the texts of a shard.
MARK = 1


def sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values, step = function(values[:-step], values[step:]), 2 * step
    return function(values[:step - width], values[width - step:]) if width > step else values


def anchored_runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """The runs of all texts: number of the text, first window, end of the last window, anchor, hash of the run, and
    whether the anchor may occur twice in the run, as in text that repeats itself at short distance."""
    data, offsets = flat(texts)
    n, width = len(data), SIZE - ANCHOR + 1
    if n < SIZE:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    power, inverse = powers(n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * power[:n])])
    hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[:n - ANCHOR + 1])
    least = sliding(np.minimum, hashes, width)
    chosen = np.flatnonzero(sliding(np.maximum, np.pad(least, width - 1), width) == hashes)
    tied = hashes[chosen[1:]][(hashes[chosen[1:]] == hashes[chosen[:-1]]) & (np.diff(chosen) <= width)]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))[:len(least)]
    first = np.ones(len(least), dtype=bool)
    first[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(first)
    limit = offsets[text[start] + 1]
    end = np.minimum(np.append(start[1:], len(least)) + SIZE - 1, limit)
    start, end = (x[end - start >= SIZE] for x in (start, end))
    text = text[start]
    return (text, start - offsets[text], end - offsets[text], least[start].view(np.int64),
            mix((sums[end] - sums[start]) * inverse[start]).view(np.int64), np.isin(least[start], tied).astype(np.int64))


def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            *_, anchor, _, twice = anchored_runs(block.column("text"))
            anchor, n = np.unique(np.append(anchor, anchor[twice == 1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(n)], ["anchor", "n"])


def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch):
            text, start, end, anchor, run, twice = anchored_runs(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("id").take(pa.array(text)), block.column("check").take(pa.array(text)),
                                              *map(pa.array, (start.astype(np.int32), end.astype(np.int32), anchor, run, twice))],
                                             ["id", "check", "start", "end", "anchor", "run", "twice"])


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs that are listed with each text."""
    for batch in batches:
        for text, runs in zip(batch.column("text"), batch.column("runs").to_pylist()):
            data = text.as_py().encode()
            yield pa.RecordBatch.from_pylist([{**{k: r[k] for k in ("anchor", "run")}, "body": data[r["start"]:r["end"]]} for r in runs],
                                             pa.schema([("anchor", pa.int64()), ("run", pa.int64()), ("body", pa.binary())]))


def joined(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bodies one after another, and where each starts. Behind each stands a mark of bytes that UTF-8 never has."""
    starts = np.cumsum([0, *(len(b) + MARK for b in bodies)])
    return np.frombuffer(b"".join(b + b"\xff" * MARK for b in bodies), dtype=np.uint8), starts


def spans_of(found: np.ndarray) -> list[tuple[int, int]]:
    """The stretches covered by windows that start where ``found`` is true."""
    at = np.flatnonzero(found)
    if not len(at):
        return []
    gap = np.flatnonzero(np.diff(at) > SIZE)
    return list(zip(at[np.append(0, gap + 1)].tolist(), (at[np.append(gap, len(at) - 1)] + SIZE).tolist()))


CUTS = pa.schema([("anchor", pa.int64()), ("run", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
SPANS = "array<struct<start:int,end:int>>"


def cuts(rows: list[dict], found: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    # A window that runs into the mark behind its body is none.
    spans = [[{"start": a, "end": b} for a, b in spans_of(found[s:e - MARK - SIZE + 1])] for s, e in zip(starts[:-1], starts[1:])]
    return pa.RecordBatch.from_pylist([{"anchor": r["anchor"], "run": r["run"], "spans": s} for r, s in zip(rows, spans)], CUTS)


def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated stretches of each run in a shard."""
    rows = [r for batch in batches for r in batch.to_pylist()]
    if rows:
        data, starts = joined([r["body"] for r in rows])
        yield cuts(rows, repeated_windows(data, SIZE), starts)


def fingerprints(data: np.ndarray) -> np.ndarray:
    """A 128-bit fingerprint of the window at each position but the last ones, as two columns."""
    power, inverse = powers(len(data))
    found = []
    for values in (data + np.uint64(1), mix(data + np.uint64(1))):
        sums = np.concatenate([[np.uint64(0)], np.cumsum(values * power[:len(data)])])
        found.append(mix((sums[SIZE:] - sums[:-SIZE]) * inverse[:len(data) - SIZE + 1]).view(np.int64))
    return np.stack(found, axis=1)


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the runs of widely spread anchors, each with its place."""
    for batch in batches:
        for row in batch.to_pylist():
            own = fingerprints(np.frombuffer(row["body"], dtype=np.uint8))
            n = len(own)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, row["anchor"])), pa.array(np.full(n, row["run"])), pa.array(np.arange(n, dtype=np.int32)),
                                              pa.array(own[:, 0]), pa.array(own[:, 1])], ["anchor", "run", "start", "a", "b"])


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated stretches."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
            data = (text.as_py() or "").encode()
            kept, at, removed, n = [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if start > at or n == 0:
                    n += 1
                    kept.append(data[at:start])
                removed += max(0, end - max(start, at))
                at = max(at, end)
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), removed, n, hashlib.sha256(kept).hexdigest()))
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.string()))]
        if rows:
            yield pa.RecordBatch.from_arrays([batch.column("doc"), *columns], ["doc", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """The repeated stretches of each text (id, check, text), in bytes: ``id``, ``check`` and ``spans``, in any order."""
    anchors = texts.select("text").mapInArrow(count_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    anchors = scratch.table(anchors.where("n > 1").select("anchor"), "anchors")
    runs = texts.mapInArrow(list_runs, "id long, check long, start int, end int, anchor long, run long, twice long")
    runs = scratch.table(runs.join(anchors, "anchor"), "runs")
    distinct = scratch.table(runs.groupBy("anchor", "run").agg(F.count("*").alias("n"), F.max("twice").alias("twice"),
                                                              F.min(F.struct("id", "check", "start", "end")).alias("at")), "distinct")
    whole = distinct.where("n > 1").select("anchor", "run", F.array(F.struct(F.lit(0).alias("start"), (F.col("at.end") - F.col("at.start")).alias("end"))).alias("spans"))

    variety = distinct.groupBy("anchor").agg(F.sum(1 + F.col("twice")).alias("variety")).where("variety > 1")
    mixed = distinct.join(scratch.table(variety, "variety"), "anchor").select("anchor", "run", "variety", "at.*")
    mixed = scratch.table(mixed, "mixed")
    narrow, wide = (mixed.where(f"variety {sign} {SHARD_RUNS}") for sign in ("<=", ">"))
    of_text = lambda m: m.groupBy("id", "check").agg(F.collect_list(F.struct("anchor", "run", "start", "end")).alias("runs"))
    bodies = lambda m: (texts.join(scratch.table(of_text(m), f"listed-{m is wide}"), ["id", "check"]).select("text", "runs")
                        .mapInArrow(cut_out, "anchor long, run long, body binary").dropDuplicates(["anchor", "run"]))

    size = mixed.agg(F.sum(F.col("end") - F.col("start") + MARK)).first()[0] or 0
    found = whole.unionByName(bodies(narrow).repartition(1 + size // SHARD_BYTES, "anchor")
                              .mapInArrow(search_shard, f"anchor long, run long, spans {SPANS}"))
    if not wide.isEmpty():
        windows = scratch.table(bodies(wide).mapInArrow(list_windows, "anchor long, run long, start int, a long, b long")
                                .withColumn("salt", F.pmod("run", F.lit(64))), "windows")
        again = with_group_totals(windows, ["a", "b"], {"n": ("count(1)", "sum")}, where="n > 1")
        found = found.unionByName(again.groupBy("anchor", "run").agg(
            F.collect_list(F.struct("start", (F.col("start") + SIZE).alias("end"))).alias("spans")))
    found = scratch.table(found.where("size(spans) > 0"), "found")
    return (runs.join(found, ["anchor", "run"])
            .select("id", "check", F.transform("spans", lambda s: F.struct((s["start"] + F.col("start")).alias("start"),
                                                                          (s["end"] + F.col("start")).alias("end"))).alias("spans"))
            .groupBy("id", "check").agg(F.flatten(F.collect_set("spans")).alias("spans")))


def without_repeats(docs: DataFrame, carry: list[str] | None = None, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with what is left of its text after all repeated passages of 200 bytes and more are cut.

    Every copy of a passage goes, the first one too, and passages never run from one text into another. Returns ``doc``
    (a struct of the ``carry`` columns, all by default), ``n_bytes``, ``n_removed``, ``n_spans`` (stretches cut out) and
    ``kept_sha256`` (of the bytes left). Null equals the empty text. Ids are whole numbers or null; repeated rows are
    copies of each other. An empty table gives an empty result. Columns may have any name.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    body = F.coalesce(F.col(text), F.lit(""))
    # Rows without an id are told apart by 128 bits of their text.
    digest = lambda part: F.xxhash64(F.lit(part), F.col(id_col).isNull(), body)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.coalesce(F.col(id_col).cast("long"), digest(1)).alias("id"), digest(2).alias("check"), body.alias("text"))
    spans = scratch.table(repeated_spans(rows.select("id", "check", "text"), scratch), "spans")
    schema = StructType([rows.schema["doc"], *[StructField(c, LongType()) for c in ("n_bytes", "n_removed", "n_spans")],
                         StructField("kept_sha256", StringType())])
    return rows.join(spans, ["id", "check"], "left").select("doc", "text", "spans").mapInArrow(remove_spans, schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many bytes occur elsewhere in passages of 200 bytes, and the hash of the rest."""
    found = without_repeats(read_corpus(spark, folder), carry=["doc_id"])
    return found.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
