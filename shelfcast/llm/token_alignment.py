"""Alignment of the tokens that two tokenizers make of the same texts.

Both chains of tokens cover the same bytes. Where a token of each ends at the same byte, the text falls into groups; tokens
that share bytes are linked. The work is done on whole Arrow columns, for a block of documents at a time: token lengths add up
to ends within each document, and one hash join of the ends lists the links. What a link counts for depends on the whole
corpus: every block counts its own id pairs, Spark adds these counts up, and each block gets the totals of its pairs back.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.byte_bpe import REMEMBERED, Decoder, Encoder, once, read_vocabulary
from shelfcast.llm.tables import read_corpus
from shelfcast.llm.text_arrays import BLOCK, blocks
from shelfcast.llm.tokens import MARKER, read_model
from shelfcast.session import Scratch

UNIT = re.compile(" *[^ ]+| +")

#: Characters of a long text that are aligned together, and the last character of a word before a space.
SECTION, BORDER = BLOCK, re.compile(r"\S(?= )")


class Pieces(dict):
    """The piece ids of each unit seen so far, by the sentencepiece library; None where they do not spell the unit.

    A unit is a stretch without spaces and the spaces before it. No piece has a space behind another character, so merging
    never joins two units, and each distinct one is encoded once.
    """

    def __init__(self, shared: dict):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.processor = SentencePieceProcessor(model_proto=shared["pieces"])
        self.texts = [bytes([int(text[3:5], 16)]) if kind == 6 else text.replace(MARKER, " ").encode()
                      for text, _, kind in read_model(shared["pieces"])]
        if any(b" " in text.lstrip(b" ") for text in self.texts):
            raise ValueError("a piece of the model has a space behind another character")
        self.lengths = np.array([len(t) for t in self.texts])

    def learn(self, units: list[str]) -> None:
        # The library puts a space in front of what it encodes, but makes nothing of an empty text.
        found = self.processor.encode([u[1:] for u in units], num_threads=1)
        for unit, ids in zip(units, found):
            ids = ids if unit != " " else [self.processor.piece_to_id(MARKER)]
            spelled = b"".join([self.texts[i] for i in ids]) == unit.encode()
            self[unit] = np.array(ids, dtype="<i4").tobytes() if spelled else None

    def encode(self, texts: list[str]) -> list[bytes | None]:
        """The piece ids of each text, which starts with a space, as bytes; None where they do not spell the text."""
        units = [UNIT.findall(text) for text in texts]
        if len(self) > REMEMBERED:
            self.clear()
        self.learn([u for u in dict.fromkeys(chain.from_iterable(units)) if u not in self])
        parts = [list(map(self.get, own)) for own in units]
        return [None if None in own else b"".join(own) for own in parts]


def token_ends(tokens: pa.ListArray, lengths: np.ndarray, name: str) -> pa.Table:
    """Each token's id and number, and the place where it ends: its document in the upper half, the byte in the lower."""
    ids, doc = pc.list_flatten(tokens), pc.list_parent_indices(tokens)
    total = pc.cumulative_sum(pa.array(lengths[ids.to_numpy()]))
    before = np.concatenate([[0], total.to_numpy()])[tokens.offsets.to_numpy()[:-1]]
    end = pc.subtract(total, pc.take(pa.array(before), doc))
    place = pc.add(pc.shift_left(pc.cast(doc, pa.int64()), 32), end)
    return pa.table({"place": place, name: pc.cast(ids, pa.int64()), f"{name}_at": pa.array(np.arange(len(ids)))})


def linked(a: pa.ListArray, b: pa.ListArray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> pa.Table:
    """The links of all documents in text order: the ids ``a`` and ``b``, their documents, and, where a group ends, the numbers
    of both tokens.

    Between two neighbouring ends lies one stretch of bytes, and each linked pair of tokens shares just one.
    """
    ends = token_ends(a, a_lengths, "a").join(token_ends(b, b_lengths, "b"), "place", join_type="full outer", use_threads=False)
    ends = ends.take(pc.sort_indices(ends["place"])).combine_chunks()
    both = pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"]))
    return pa.table({"doc": pc.shift_right(ends["place"], 32), "a": pc.fill_null_backward(ends["a"]), "b": pc.fill_null_backward(ends["b"]),
                     "ends": both, "a_at": ends["a_at"], "b_at": ends["b_at"]})


def lists(values: pa.Array, owner: np.ndarray, count: int) -> pa.ListArray:
    """The values of each owner, given in the owners' order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)), values)


def group_texts(a: pa.ListArray, b: pa.ListArray, links: pa.Table) -> pa.Array:
    """The groups of each document as text, such as ``12,7|40;3|5,6``: the ids of both sides of each group."""
    cuts = links.filter(links["ends"]).combine_chunks()
    sides = []
    for tokens, name in ((a, "a_at"), (b, "b_at")):
        ends = np.concatenate([[0], cuts[name].to_numpy() + 1]).astype(np.int32)
        sides.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pc.cast(pc.list_flatten(tokens), pa.string())), ","))
    return pc.binary_join(lists(pc.binary_join_element_wise(*sides, "|"), cuts["doc"].to_numpy(), len(a)), ";")


def sections(text: str, size: int) -> Iterator[str]:
    """A text that starts with a space, in parts that do so too. Behind a word and before a space, tokens of both sides end."""
    start = 0
    while len(text) - start > size and (cut := BORDER.search(text, start + size)):
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def align(docs: DataFrame, first: str, second: str, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the alignment of its tokens, one space put before the text.

    ``first`` is the path of a byte-level BPE tokenizer file, ``second`` that of a SentencePiece BPE model; the caller's process
    reads both. Returns the ``block`` that a document was worked on in, ``doc`` (a struct of the ``carry`` columns, all by
    default), ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups_sha256`` of the groups as text. ``pairs`` are the
    document's distinct linked id pairs, as numbers into the block's ``dictionary``, and ``links`` how often each is linked. The
    first document of a block holds the dictionary: each pair and how many documents of the block have it.

    Texts that are null, empty, or not spelled by their tokens have none. Names of special tokens are ordinary text.
    Repeated rows count one by one, columns may have any name, and an empty table gives an empty result. A long text is
    aligned part by part.
    """
    with open(second, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(first) | {"pieces": file.read()})

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, pieces = (once(shared, kind) for kind in (Encoder, Decoder, Pieces))
        number, lengths = TaskContext.get().partitionId() << 32, np.diff(decoder.offsets)
        for batch in batches:
            for block in blocks(batch):
                texts = [" " + t if t else "" for t in block.column("text").fill_null("").to_pylist()]
                yield aligned_block(number, block.column("doc"), texts, encoder, pieces, lengths)
                number += 1

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"), F.col(text).alias("text"))
    schema = StructType([*StructType.fromDDL("block LONG"), rows.schema["doc"], *StructType.fromDDL(
        "n_a LONG, n_b LONG, n_groups LONG, n_links LONG, groups_sha256 STRING, pairs ARRAY<INT>, links ARRAY<INT>, "
        "dictionary ARRAY<STRUCT<pair: LONG, holders: INT>>")])
    return rows.mapInArrow(aligned, schema)


def aligned_block(number: int, docs: pa.Array, texts: list[str], encoder: Encoder, pieces: Pieces, lengths: np.ndarray) -> pa.RecordBatch:
    """The alignment of a block's texts. Only a block of one long text has several rounds, one for each section."""
    n, long = len(docs), len(texts) == 1 and len(texts[0]) > SECTION
    rounds = [[part] for part in sections(texts[0], SECTION)] if long else [texts]
    found = [pieces.encode(part) for part in rounds]
    if long and any(ids is None for ids, in found):
        rounds, found = [texts], [[None]]
    counts, digests, held = np.zeros((4, n), dtype=np.int64), [sha256() for _ in texts], []
    for part, spelled in zip(rounds, found):
        ends = np.cumsum([0] + [len(ids or b"") // 4 for ids in spelled]).astype(np.int32)
        b = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids or b"" for ids in spelled), dtype="<i4")))
        a = encoder.encode([t if ids else "" for t, ids in zip(part, spelled)], added=False)
        links = linked(a, b, lengths, pieces.lengths)
        doc = links["doc"].to_numpy()
        for digest, before, groups in zip(digests, counts[2], group_texts(a, b, links).to_pylist()):
            digest.update((";" + groups if before else groups).encode())
        counts += np.stack([a.value_lengths().to_numpy(), b.value_lengths().to_numpy(),
                            np.bincount(doc[links["ends"].to_numpy()], minlength=n), np.bincount(doc, minlength=n)])
        pair = pc.add(pc.shift_left(links["a"], 32), links["b"])
        held.append(pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]))

    held = pa.concat_tables(held).group_by(["doc", "pair"], use_threads=False).aggregate([("count_all", "sum")]) if long else held[0]
    held = held.rename_columns(["doc", "pair", "links"]).take(pc.sort_indices(held["doc"]))
    holders = held.group_by("pair", use_threads=False).aggregate([([], "count_all")])
    pairs, holders = (holders[c].combine_chunks() for c in ("pair", "count_all"))
    entries = pa.StructArray.from_arrays([pairs, holders.cast(pa.int32())], ["pair", "holders"])
    owner = held["doc"].to_numpy()
    whole = np.full(n + 1, len(entries), dtype=np.int32)
    whole[0] = 0
    columns = {
        "block": pa.array(np.full(n, number)), "doc": docs, **dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts))),
        "groups_sha256": pa.array([digest.hexdigest() if count else "" for digest, count in zip(digests, counts[0])], pa.string()),
        "pairs": lists(pc.index_in(held["pair"].combine_chunks(), pairs), owner, n),
        "links": lists(held["links"].combine_chunks().cast(pa.int32()), owner, n),
        "dictionary": pa.ListArray.from_arrays(pa.array(whole), entries)}
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Adds ``count_sum`` and ``n_best`` to a written result of :func:`align`.

    An id pair counts for the documents that have it linked. ``count_sum`` adds that up over a document's links, and ``n_best``
    counts the links whose pair has the most documents of all pairs with its first id.
    """
    entries = aligned.select("block", F.posexplode("dictionary").alias("number", "entry")).select(
        F.col("block").alias("owner"), "number", "entry.*")
    counts = entries.groupBy("pair").agg(F.sum("holders").alias("documents"))
    # At most one row for each piece of the second vocabulary shares a first id.
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", F.col("documents") == most)
    wanted = entries.join(counts, "pair").select("owner", "number", "documents", "best")

    def totals(docs: pa.Table, found: pa.Table) -> pa.Table:
        documents, best = np.zeros(len(found), dtype=np.int64), np.zeros(len(found), dtype=np.int64)
        number = found["number"].to_numpy()
        documents[number], best[number] = found["documents"].to_numpy(), found["best"].to_numpy()
        docs = docs.combine_chunks()
        pairs, times = (pc.list_flatten(docs[c]).to_numpy() for c in ("pairs", "links"))
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(docs["pairs"]).to_numpy())])
        for name, value in (("n_best", best), ("count_sum", documents)):
            docs = docs.append_column(name, pa.array(np.diff(np.concatenate([[0], np.cumsum(value[pairs] * times)])[ends])))
        return docs.drop_columns(["block", "pairs", "links"])

    docs = aligned.drop("dictionary")
    schema = StructType([*docs.drop("block", "pairs", "links").schema, *StructType.fromDDL("n_best LONG, count_sum LONG")])
    return docs.groupBy("block").cogroup(wanted.groupBy("owner")).applyInArrow(totals, schema)


def document_token_alignment(spark: SparkSession, folder: str, models: str | None = None) -> DataFrame:
    """The alignment of all documents' tokens by ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder ``models``, by
    default TOKENIZER_DIR."""
    models = models or os.environ["TOKENIZER_DIR"]
    aligned = align(read_corpus(spark, folder), os.path.join(models, "byte_bpe_50k.json"), os.path.join(models, "piece_bpe_32k.model"),
                    carry=["doc_id"])
    found = with_pair_counts(Scratch(spark, "token-alignment").table(aligned, "blocks"))
    return found.select("doc.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
