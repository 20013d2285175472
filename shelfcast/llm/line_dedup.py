"""Line deduplication by alignment: passages that an earlier document already has are cut from later ones.

Every line, and every run of lines of 20 or 200 characters, leads from each document that has it to the first one that does.
So a document is aligned with few partners for each of its lines, and a line in many documents makes no more pairs than
it has documents. Patience diff
aligns two documents on the lines that each has once, and extends the matches to their neighbours. Passages that it
leaves, as their lines occur several times or in another order, are found by the hashes of runs of lines.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import read_corpus, with_group_totals
from shelfcast.llm.text_arrays import mix, powers
from shelfcast.session import Scratch

#: Characters of an aligned block that is worth cutting, and of a line that can lead to another document.
MIN_BLOCK, MIN_LINE = 200, 20

#: Characters of the runs of lines that can lead to another document.
LEADS = (MIN_LINE, MIN_BLOCK)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of their first part, whose second part increases too."""
    ends: list[int] = []
    last: list[int] = []
    before = []
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(ends, b)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [b], [i]
    found, i = [], last[-1] if last else -1
    while i >= 0:
        found.append(pairs[i])
        i = before[i]
    return found[::-1]


def patience_blocks(earlier: list[int], later: list[int]) -> list[tuple[int, int]]:
    """Runs of lines (start, end) of ``later`` that align with ``earlier``."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(earlier), 0, len(later))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and earlier[a0] == later[b0]:
            matched.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and earlier[a1 - 1] == later[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            matched.append((a1, b1))
        times_a, times_b = Counter(earlier[a0:a1]), Counter(later[b0:b1])
        where = {h: i for i, h in enumerate(earlier[a0:a1], a0) if times_a[h] == 1}
        anchors = increasing([(b, where[h]) for b, h in enumerate(later[b0:b1], b0) if times_b[h] == 1 and h in where])
        for b, a in anchors:
            matched.append((a, b))
            gaps.append((a0, a, b0, b))
            a0, b0 = a + 1, b + 1
        if anchors:
            gaps.append((a0, a1, b0, b1))
    blocks: list[tuple[int, int]] = []
    previous = (-2, -2)
    for a, b in sorted(matched, key=lambda m: m[1]):
        if (a - 1, b - 1) == previous:
            blocks[-1] = (blocks[-1][0], b + 1)
        else:
            blocks.append((b, b + 1))
        previous = (a, b)
    return blocks


def run_hashes(lines: list[int], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each run of lines from ``start`` to ``end``."""
    power, inverse = powers(len(lines))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(np.array(lines, dtype=np.int64).view(np.uint64)) * power[:len(lines)])])
    return mix((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def shared_blocks(earlier: list[int], later: list[int], sizes: list[int]) -> list[tuple[int, int]]:
    """Runs of lines (start, end) of ``later`` made up of blocks of sufficient size that ``earlier`` has anywhere."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(len(total))
    # The shortest sufficient blocks from each line on, and up to each line.
    start = np.concatenate([at, np.searchsorted(total, total - MIN_BLOCK, side="right") - 1])
    end = np.concatenate([np.searchsorted(total, total + MIN_BLOCK), at])
    there = (start >= 0) & (end < len(total))
    start, end = start[there], end[there]
    wanted, edges = run_hashes(later, start, end), np.zeros(len(total), dtype=np.int64)
    for length in np.unique(end - start):
        first = np.arange(len(earlier) - length + 1)
        found = (end - start == length) & np.isin(wanted, run_hashes(earlier, first, first + length))
        np.add.at(edges, start[found], 1)
        np.add.at(edges, end[found], -1)
    change = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0, [0]]).astype(np.int8)))
    return list(zip(change[::2].tolist(), change[1::2].tolist()))


def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of each pair's later document that are long enough, as (row, start, end)."""
    for batch in batches:
        found = []
        for row, earlier, later, sizes in zip(*(batch.column(c).to_pylist() for c in ("row", "earlier", "later", "sizes"))):
            found += [(row, a, b) for a, b in patience_blocks(earlier, later) if sum(sizes[a:b]) >= MIN_BLOCK]
            found += [(row, a, b) for a, b in shared_blocks(earlier, later, sizes)]
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int64(), pa.int32(), pa.int32()))],
                                         ["row", "start", "end"])


def leading_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of the shortest run of lines from each line on that has enough characters, without outer spaces."""
    for batch in batches:
        rows, hashes = [], []
        for row, lines, widths in zip(*(batch.column(c).to_pylist() for c in ("row", "hashes", "widths"))):
            total = np.concatenate([[0], np.cumsum(widths)])
            for size in LEADS:
                end = np.searchsorted(total, total + size)
                start = np.flatnonzero(end < len(total))
                hashes.append(np.unique(run_hashes(lines, start, end[start])).view(np.int64))
                rows.append(np.full(len(hashes[-1]), row))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(hashes))], ["row", "hash"])


def repeated_blocks(docs: DataFrame, carry: list[str] | None = None, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every row of ``docs`` with the blocks of lines that it shares with an earlier document.

    Returns ``doc`` (a struct of the ``carry`` columns, all by default), ``n_lines``, ``blocks`` (start and end, in lines,
    sorted and without overlaps) and ``kept_text``. Documents are ordered by id, null ids first; rows of one id stand in
    any order, and one of several equal rows keeps its text. Null and empty texts are one empty line. An empty table
    gives an empty result. Columns may have any name.
    """
    scratch = Scratch(docs.sparkSession, "line-blocks")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"), F.col(id_col).alias("id"),
                       lines.alias("lines"))
    rows = scratch.table(rows.orderBy("id").select("doc", "lines", F.monotonically_increasing_id().alias("row")), "rows")
    hashed = scratch.table(rows.select("row", F.transform("lines", lambda x: F.xxhash64(F.trim(x))).alias("hashes"),
                                       F.transform("lines", lambda x: F.length(x)).alias("sizes"),
                                       F.transform("lines", lambda x: F.length(F.trim(x))).alias("widths")), "hashed")

    entries = (hashed.select("row", F.explode(F.array_distinct(F.arrays_zip("hashes", "sizes"))).alias("line"))
               .where(F.col("line.sizes") >= MIN_LINE)
               .select("row", F.col("line.hashes").alias("hash"))
               .unionByName(hashed.select("row", "hashes", "widths").mapInArrow(leading_runs, "row long, hash long"))
               .withColumn("salt", F.pmod(F.xxhash64("row"), F.lit(64))))
    pairs = (with_group_totals(entries, ["hash"], {"first": ("min(row)", "min"), "last": ("max(row)", "max")}, where="first < last")
             .where("row > first").select("row", "first").distinct())
    pairs = scratch.table(pairs, "pairs")
    later = hashed.select("row", F.col("hashes").alias("later"), "sizes")
    earlier = hashed.select(F.col("row").alias("first"), F.col("hashes").alias("earlier"))
    found = pairs.join(later, "row").join(earlier, "first").mapInArrow(align, "row long, start int, end int")

    merged = F.aggregate(F.array_sort(F.collect_set(F.struct("start", "end"))), F.array().cast("array<struct<start:int,end:int>>"),
                         lambda seen, b: F.when(F.coalesce(F.try_element_at(seen, F.lit(-1))["end"] >= b["start"], F.lit(False)), F.concat(
                             F.slice(seen, 1, F.size(seen) - 1), F.array(F.struct(F.try_element_at(seen, F.lit(-1))["start"].alias("start"),
                                                                                  F.greatest(F.try_element_at(seen, F.lit(-1))["end"], b["end"]).alias("end")))))
                         .otherwise(F.concat(seen, F.array(b))))
    cut = found.groupBy("row").agg(merged.alias("blocks"))
    kept = F.filter("lines", lambda x, i: ~F.exists("blocks", lambda b: (b["start"] <= i) & (i < b["end"])))
    return (rows.join(cut, "row", "left").withColumn("blocks", F.coalesce("blocks", F.array().cast("array<struct<start:int,end:int>>")))
            .select("doc", F.size("lines").alias("n_lines"), "blocks", F.array_join(kept, "\n").alias("kept_text")))


def document_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the lines cut because an earlier document has them, and the hash of what is left."""
    found = repeated_blocks(read_corpus(spark, folder), carry=["doc_id"])
    removed = F.aggregate("blocks", F.lit(0), lambda n, b: n + b["end"] - b["start"])
    return found.select("doc.doc_id", "n_lines", removed.alias("n_removed"), "blocks", F.sha2("kept_text", 256).alias("kept_sha256"))
