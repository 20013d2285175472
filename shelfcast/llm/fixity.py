"""Fixity audit of web archives: find damaged records of a replica by comparing hash trees.

The records of an archive are hashed, then the records of each range of offsets, then groups of neighbouring ranges,
and so on up to one root for all archives. Where two replicas agree on a node, everything below it is equal, so only
branches that differ are followed down.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import Scratch

#: Bytes of an archive that a leaf of the tree covers, and children of a node.
RANGE_BYTES, FANOUT = 64 << 10, 16

#: Pages that an archive holds, by their numbers.
ARCHIVE_PAGES = 1000

#: What follows the content of a WARC record, and its header: lines up to an empty one, of which one gives the length.
RECORD_END = "\r\n\r\n"
HEADER = re.compile(rb"WARC/1\.[01]\r\n(?:[^\r\n]+\r\n)*?Content-Length: (?P<length>\d+)\r\n(?:[^\r\n]+\r\n)*\r\n")


def archive_records(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC records of crawled pages (page_id, url, html): ``archive``, ``offset``, ``page_id`` and ``record``.

    An archive holds the pages of a range of numbers, in their order. ``captured`` is the time of the crawl, which every record must
    state. A null page is a record without content, a null url is left empty, and null numbers have an archive of their own, -1.
    Other columns are not archived.
    """
    html, url, number = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit("")), F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:sha256:"), F.sha2(F.concat_ws("\n", number, url, html), 256),
                      F.lit(f">\r\nWARC-Date: {captured}\r\nWARC-Target-URI: "), url, F.lit("\r\nPage-Number: "), number,
                      F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(html).cast("string"),
                      F.lit("\r\n\r\n"), html, F.lit(RECORD_END))
    before = Window.partitionBy("archive").orderBy("page_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return (pages.select(F.coalesce(F.floor(F.col("page_id") / ARCHIVE_PAGES), F.lit(-1)).alias("archive"), "page_id", record.alias("record"))
            .withColumn("digest", F.sha2("record", 256))
            .select("archive", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "page_id", "record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write each archive as one WARC file, ``folder/archive=<number>/``, with its records in the order of their offsets."""
    body = F.expr(f"left(record, length(record) - {len(RECORD_END)})")
    (records.repartition("archive").sortWithinPartitions("archive", "offset").select("archive", body.alias("value"))
     .write.partitionBy("archive").option("lineSep", RECORD_END).text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of WARC files below ``folder/archive=<number>/``, as :func:`archive_records` returns them.

    A record ends where its length says, whatever its content holds. What is no record, such as the rest of a file behind a
    damaged header, becomes one record without a page number. A task holds one file at a time.
    """
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("archive").to_pylist(), batch.column("content")):
                rows = [(archive, *found) for found in split_records(content.as_py())]
                for start in range(0, len(rows), 100):
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[start:start + 100]), kinds)], ["archive", "offset", "page_id", "record"])

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary, archive long").load(folder)
    return files.select("archive", "content").mapInArrow(records, "archive long, offset long, page_id long, record string")


def split_records(content: bytes) -> Iterator[tuple[int, int | None, str]]:
    """The offset, page number and text of each record of a WARC file."""
    at = 0
    while at < len(content):
        header = HEADER.match(content, at)
        end = header.end() + int(header["length"]) + len(RECORD_END) if header else len(content)
        number = re.search(rb"\r\nPage-Number: (-?\d+)\r\n", header[0]) if header else None
        yield at, int(number[1]) if number else None, content[at:end].decode("utf-8", "replace")
        at = end


class HashTree:
    """The levels of one replica's tree, from the records' hashes to the root."""

    def __init__(self, records: DataFrame, scratch: Scratch, name: str, heights: tuple[int, int]):
        self.records = scratch.table(records.select(
            "archive", "offset", "page_id", F.octet_length("record").alias("length"), F.sha2("record", 256).alias("hash"),
            F.floor(F.col("offset") / RANGE_BYTES).alias("range")), f"{name}-records")
        leaf = self.records.select("archive", "range", F.struct("offset", "length", "hash").alias("child"))
        self.levels = [scratch.table(self._joined(leaf), f"{name}-0")]
        for level in range(sum(heights)):
            below = self.levels[-1].select(*self.parent(level, heights), F.struct("archive", "range", "hash").alias("child"))
            self.levels.append(scratch.table(self._joined(below), f"{name}-{level + 1}"))

    @staticmethod
    def _joined(children: DataFrame) -> DataFrame:
        """The hash of each node's children in order; a node has few."""
        return children.groupBy("archive", "range").agg(F.sha2(F.to_json(F.array_sort(F.collect_list("child"))), 256).alias("hash"))

    @staticmethod
    def parent(level: int, heights: tuple[int, int]) -> list:
        """The place of a node's parent: ranges of one archive are joined first, then archives."""
        archive, place = F.col("archive"), F.col("range")
        if level < heights[0]:
            return [archive, F.floor(place / FANOUT).alias("range")]
        return [F.floor(archive / FANOUT).alias("archive"), place]


def height(largest: int | None) -> int:
    """How many times numbers up to ``largest`` have to be grouped until one group is left."""
    levels = 0
    while (largest or 0) > 0:
        largest, levels = largest // FANOUT, levels + 1
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records that differ between two replicas of the same archives (``archive``, ``offset``, ``page_id``, ``record``).

    Returns ``archive``, ``offset``, ``page_id``, ``state`` (``changed``, ``missing`` in the replica or ``added`` to it),
    ``expected`` and ``found`` (hashes of the records). Equal replicas, empty ones included, give an empty result.
    Archives are numbered from -1.
    """
    scratch = Scratch(original.sparkSession, "fixity")
    shifted = lambda r: r.withColumn("archive", F.col("archive") + 1)
    both = shifted(original).select("archive", "offset").unionByName(shifted(replica).select("archive", "offset"))
    most = both.agg(F.max("archive").alias("archive"), F.floor(F.max("offset") / RANGE_BYTES).alias("range")).first()
    heights = (height(most["range"]), height(most["archive"]))
    trees = [HashTree(shifted(r), scratch, name, heights) for name, r in (("original", original), ("replica", replica))]

    differing = None
    for level in reversed(range(sum(heights) + 1)):
        sides = [t.levels[level] for t in trees]
        if differing is not None:  # only children of nodes that differ
            up = [c.alias(n) for c, n in zip(HashTree.parent(level, heights), ("up_archive", "up_range"))]
            above = differing.select(F.col("archive").alias("up_archive"), F.col("range").alias("up_range"))
            sides = [s.select("*", *up).join(above, ["up_archive", "up_range"], "left_semi").select("archive", "range", "hash") for s in sides]
        differing = (sides[0].join(sides[1].withColumnRenamed("hash", "other"), ["archive", "range"], "full")
                     .where(~F.col("hash").eqNullSafe(F.col("other"))).select("archive", "range"))
        differing = scratch.table(differing, f"differing-{level}")
    sides = [t.records.join(differing, ["archive", "range"], "left_semi") for t in trees]
    expected = sides[0].select("archive", "offset", F.col("page_id").alias("page"), F.col("hash").alias("expected"))
    found = sides[1].select("archive", "offset", "page_id", F.col("hash").alias("found"))
    state = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return (expected.join(found, ["archive", "offset"], "full").where(~F.col("expected").eqNullSafe(F.col("found")))
            .select((F.col("archive") - 1).alias("archive"), "offset", F.coalesce("page", "page_id").alias("page_id"), state.alias("state"),
                    "expected", "found"))
