"""Fill-in-the-middle training texts: a document's middle part is moved to its end, behind marks that say what is what.

A document is cut into pieces of whole units (a word with the white space before it), each with its position in the new
text. One shuffle with a secondary sort brings the pieces of a document together in that order, so a task streams them
and holds one piece at a time, however long the document is. Sorting the same partitions by the old positions restores
the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from shelfcast.llm.tables import read_corpus
from shelfcast.llm.text_arrays import blocks, flat

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

#: The order of the marked parts in a text, by its form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
ORIGINAL = (PREFIX, MIDDLE, SUFFIX)

#: Bytes of a piece.
PIECE = 1 << 16

#: The position of the row that follows the pieces of a document and holds its columns.
LAST = (1 << 63) - 1

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True


def unit_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where units end in texts that stand one after another. White space at the end of a text is a unit."""
    space = _SPACES[data]
    last = np.zeros(len(data), dtype=bool)
    last[:-1] = ~space[:-1] & space[1:]
    last[offsets[1:][np.diff(offsets) > 0] - 1] = True
    return np.flatnonzero(last) + 1


def chunks(data: np.ndarray, start: int, end: int, ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cuts a part into pieces of whole units and at most ``size`` bytes. A longer unit is cut between two characters."""
    while end - start > size:
        fitting = int(np.searchsorted(ends, start + size, side="right"))
        stop = int(ends[fitting - 1]) if fitting else start
        if stop <= start:
            stop = start + size
            while data[stop] & 0xC0 == 0x80:
                stop -= 1
        yield start, stop
        start = stop
    yield start, end


def cut(docs: DataFrame, carry: list[str] | None = None, id: str = "doc_id", text: str = "text", seed: int = 42,
        plain: int = 50, suffix_first: int = 80, size: int = PIECE) -> DataFrame:
    """The pieces of all documents' new texts: ``key`` of the document, ``position``, ``text`` as bytes.

    The digest of the seed and the id decides where a text is cut and which form it gets: ``plain`` percent stay as they are,
    and ``suffix_first`` percent of the others have the suffix before the prefix. Texts that are null, empty or contain a
    mark stay as they are; a null id counts as empty text. Behind the pieces of each document comes a row with ``doc`` (a
    struct of the ``carry`` columns, all by default), ``n`` units, ``form``, ``prefix_chars`` and ``middle_chars``. Rows of
    equal id and text share their pieces within a task.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
                       F.coalesce(F.col(id).cast("string"), F.lit("")).alias("id"), F.col(text).alias("text"))
    schema = StructType([
        StructField("key", BinaryType()), StructField("position", LongType()), StructField("text", BinaryType()),
        StructField("form", StringType()), StructField("n", LongType()), StructField("prefix_chars", LongType()),
        StructField("middle_chars", LongType()), StructField("doc", rows.schema["doc"].dataType)])

    def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId().to_bytes(8, "little")
        for batch in batches:
            for block in blocks(batch):
                yield cut_block(block, task)

    def cut_block(block: pa.RecordBatch, task: bytes) -> pa.RecordBatch:
        data, offsets = flat(block.column("text"))
        ends, whole = unit_ends(data, offsets), data.tobytes()
        bounds = np.searchsorted(ends, offsets, side="right")
        marked = pc.fill_null(pc.match_substring_regex(block.column("text"), "<[PSM]>"), False).to_pylist()
        pieces, rest = [], []
        for i, name in enumerate(block.column("id").to_pylist()):
            start, end = int(offsets[i]), int(offsets[i + 1])
            own = ends[bounds[i]:bounds[i + 1]]
            n = len(own)
            h = np.frombuffer(sha256(f"{seed}:{name}".encode()).digest()[:16], dtype=">u4").tolist()
            form = "plain" if not n or marked[i] or h[2] % 100 >= plain else "spm" if h[3] % 100 < suffix_first else "psm"
            key = blake2b(whole[start:end], key=blake2b(task + name.encode()).digest(), digest_size=16).digest()
            chars, parts = [None, None], [(b"", start, end)]
            if form != "plain":
                places = [start, *own.tolist()]
                first, second = (places[k] for k in sorted((h[0] % (n + 1), h[1] % (n + 1))))
                chars = [int(np.count_nonzero(data[a:b] & 0xC0 != 0x80)) for a, b in ((start, first), (first, second))]
                spans = {PREFIX: (start, first), MIDDLE: (first, second), SUFFIX: (second, end)}
                parts = [(mark, *spans[mark]) for mark in FORMS[form]]
            position = 0
            for mark, a, b in parts:
                for low, high in chunks(data, a, b, own, size):
                    pieces.append((key, position, mark + whole[low:high], form, None, None, None))
                    position, mark = position + 1, b""
            rest.append((key, LAST, None, form, n, *chars))
        kinds = [pa.binary(), pa.int64(), pa.binary(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, kind) for c, kind in zip(zip(*pieces, *rest), kinds)]
        documents = pa.concat_arrays([pa.nulls(len(pieces), block.column("doc").type), block.column("doc")])
        return pa.RecordBatch.from_arrays([*columns, documents], schema.names)

    return rows.mapInArrow(cut_batches, schema)


def together(pieces: DataFrame) -> DataFrame:
    """The pieces of each document in one task, one after another in the order of the new text."""
    return pieces.repartition("key").sortWithinPartitions("key", "position")


def streamed(batches: Iterator[pa.RecordBatch], start: Callable[[], object], finish: Callable[[object], object],
             name: str, restoring: bool = False) -> Iterator[pa.RecordBatch]:
    """Feeds the sorted pieces of each document to what ``start`` makes (anything with ``update``), and adds what ``finish``
    makes of it as column ``name`` to the document's last row.

    The pieces end here, or when ``restoring`` go on without marks and with the positions that they had in the document, as
    the marks say. Repeated rows bring each piece several times; it is fed once.
    """
    key = position = total = part = None
    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("key", "position", "text", "form")]
        kept, places, texts, found = [], [], [], []
        for i, (own, place, text, form) in enumerate(zip(*columns)):
            if own != key:
                key, position, part, total = own, None, 0, start()
            if place == position:
                continue
            if place == LAST:
                found.append(finish(total))
            else:
                position = place
                total.update(text)
                if not restoring:
                    continue
                if form != "plain" and text[:3] in ORIGINAL:
                    part, text = ORIGINAL.index(text[:3]), text[3:]
                place += part << 40
                found.append(None)
            kept.append(i)
            places.append(place)
            texts.append(text)
        out = batch.take(pa.array(kept, pa.int64()))
        out = out.set_column(1, "position", pa.array(places, pa.int64())).set_column(2, "text", pa.array(texts, pa.binary()))
        yield out.append_column(name, pa.array(found, pa.string()))


def streamed_column(pieces: DataFrame, start: Callable[[], object], finish: Callable[[object], object], name: str,
                    restoring: bool = False) -> DataFrame:
    schema = StructType([*pieces.schema.fields, StructField(name, StringType())])
    return pieces.mapInArrow(lambda batches: streamed(batches, start, finish, name, restoring), schema)


class Joined(bytearray):
    """Pieces put together."""

    update = bytearray.extend


def fill_in_middle(docs: DataFrame, **options) -> DataFrame:
    """The new text of every row of ``docs``, by the options of :func:`cut`.

    Returns ``doc``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.
    """
    return streamed_column(together(cut(docs, **options)), Joined, Joined.decode, "output").drop("key", "position", "text")


def digests(docs: DataFrame, **options) -> DataFrame:
    """As :func:`fill_in_middle`, but with ``output_sha256`` in place of the text, and ``restored_sha256`` of the document
    rebuilt from the new text. No text is ever whole in memory.
    """
    outputs = streamed_column(together(cut(docs, **options)), sha256, _hex, "output_sha256", restoring=True)
    restored = streamed_column(outputs.sortWithinPartitions("key", "position"), sha256, _hex, "restored_sha256")
    return restored.drop("key", "position", "text")


def _hex(digest: object) -> str:
    return digest.hexdigest()


def document_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for filling in the middle, and restored again."""
    found = digests(read_corpus(spark, folder), carry=["doc_id"])
    return found.select("doc.doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
