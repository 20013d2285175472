"""SentencePiece encoding and decoding: the best segmentation of a text into pieces by their log scores.

Model files write a space as a marker character; here pieces hold the space itself. A text is a chain of units: spaces
and the characters up to the next space. No piece has a space after another character, so the best segmentation of a
text is that of its units one by one, and each distinct unit is segmented once. What no piece covers becomes byte
pieces, so decoding gives every text back exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructField, StructType

from shelfcast.llm.tables import read_corpus
from shelfcast.llm.text_arrays import BLOCK, blocks

MARKER = "▁"
UNIT = re.compile(" *[^ ]+| +")

#: The score of a byte piece is below that of any chain of real pieces of a usual length.
BYTE_SCORE = -100.0


class DoubleArrayTrie:
    """A trie of byte strings in two arrays: the child of state s by byte b is t = base[s] + b if check[t] == s."""

    def __init__(self, keys: list[bytes]):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        size = 1 << 16
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)  # the key that ends in a state
        self.check[0], free, top = 0, 257, 257  # bases stay positive, as 0 marks a state without children
        waiting = [(0, 0, len(order), 0)]
        while waiting:
            state, low, high, depth = waiting.pop()
            if low < high and len(keys[order[low]]) == depth:
                self.value[state], low = order[low], low + 1
            groups, at = [], low
            while at < high:
                byte, end = keys[order[at]][depth], at + 1
                while end < high and keys[order[end]][depth] == byte:
                    end += 1
                groups.append((byte, at, end))
                at = end
            if not groups:
                continue
            # An only child fills the first hole, siblings go behind all others.
            base = (free if len(groups) == 1 else top) - groups[0][0]
            while base + 256 >= len(self.check):
                grown = len(self.check)
                self.base, self.check, self.value = (np.concatenate([a, np.full(grown, fill, np.int32)])
                                                     for a, fill in ((self.base, 0), (self.check, -1), (self.value, -1)))
            self.base[state] = base
            for byte, start, end in groups:
                self.check[base + byte] = state
                waiting.append((base + byte, start, end, depth + 1))
            top = max(top, base + groups[-1][0] + 1)
            while free < len(self.check) and self.check[free] != -1:
                free += 1

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The next state of each of many walks, -1 where there is none."""
        target = self.base[states] + codes
        return np.where((states >= 0) & (self.base[states] > 0) & (self.check[target] == states), target, -1)


def read_model(data: bytes) -> list[tuple[str, float, int]]:
    """The pieces of a SentencePiece model file with score and kind: 1 normal, 2 unknown, 3 control, 4 user-defined, 6 byte."""
    def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
        at = 0

        def number() -> int:
            nonlocal at
            value = shift = 0
            while True:
                byte, at = data[at], at + 1
                value |= (byte & 127) << shift
                shift += 7
                if byte < 128:
                    return value

        while at < len(data):
            tag = number()
            if tag & 7 == 0:
                yield tag >> 3, number()
            else:
                size = {1: 8, 5: 4}.get(tag & 7) or number()
                yield tag >> 3, data[at:at + size]
                at += size

    found = []
    for tag, piece in fields(data):
        if tag == 1:
            own = dict(fields(piece))
            found.append((own.get(1, b"").decode(), float(np.frombuffer(own.get(2, bytes(4)), "<f4")[0]), own.get(3, 1)))
    return found


class Tokenizer:
    """Pieces with log scores, for encoding by dynamic programming and for decoding."""

    def __init__(self, pieces: list[tuple[str, float, int]]):
        self.texts = [text.replace(MARKER, " ").encode() for text, _, _ in pieces]
        self.bytes = {int(text[1:-1], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == 6}
        assert len(self.bytes) == 256, "the model needs a piece for each byte"
        for byte, i in self.bytes.items():
            self.texts[i] = bytes([byte])
        for i, (_, _, kind) in enumerate(pieces):
            if kind in (2, 3):
                self.texts[i] = b""
        normal = [i for i, (text, _, kind) in enumerate(pieces) if kind in (1, 4) and MARKER not in text.lstrip(MARKER)]
        self.ids = np.array(normal, dtype=np.int32)
        score = np.array([pieces[i][1] for i in normal])
        # A model made by merging has ranks instead of log scores; a word of rank r is about 1 / r as frequent.
        ranked = len(score) > 1 and score.max() <= 0 and np.array_equal(score, np.rint(score))
        self.score = -np.log(2 - score) - np.log(np.log(len(score) + 2)) if ranked else score
        self.trie = DoubleArrayTrie([self.texts[i] for i in normal])
        self.byte_ids = np.array([self.bytes[b] for b in range(256)], dtype=np.int32)
        self.lengths = np.array([len(t) for t in self.texts], dtype=np.int64)
        self.joined = np.frombuffer(b"".join(self.texts), dtype=np.uint8)

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        with open(path, "rb") as file:
            return cls(read_model(file.read()))

    def segment(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of all units one after another, and how many each unit has.

        All units advance together, one byte at a time; each start of a piece walks the trie.
        """
        if not units:
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        size = np.array([len(u) for u in units])
        ends = np.cumsum(size)
        data = np.frombuffer(b"".join(units), dtype=np.uint8).astype(np.int32)
        n = len(data)
        # Positions count bytes of the joined units. value[i] is the best score from position i to its part's end, so
        # that the pieces can be read off from the start.
        # Narrow numbers halve the memory and sort several times faster.
        at = np.arange(n, dtype=np.int32)
        limit = np.repeat(ends.astype(np.int32), size)
        matches, state = [], np.zeros(n, dtype=np.int32)
        length = 0
        while len(at):
            state = self.trie.step(state, data[at + length])
            live = state >= 0
            at, state = at[live], state[live]
            length += 1
            hit = self.trie.value[state] >= 0
            matches.append((at[hit], np.full(hit.sum(), length, dtype=np.int32), self.trie.value[state[hit]]))
            more = at + length < limit[at]
            at, state = at[more], state[more]
        start, length, piece = (np.concatenate(m) for m in zip(*matches))
        # Places that no piece lies across part the units further, so a long stretch without spaces takes few steps.
        across = np.cumsum(np.bincount(start + 1, minlength=n + 1) - np.bincount(start + length, minlength=n + 1), dtype=np.int32)
        parts = np.flatnonzero(across == 0).astype(np.int32)
        left = np.repeat(parts[1:], np.diff(parts)) - np.arange(n, dtype=np.int32)
        marks = np.arange(1, left.max() + 2, dtype=np.min_scalar_type(left.max() + 1))
        left = left.astype(marks.dtype)
        order = np.argsort(left[start], kind="stable")  # the ends of the parts first
        start, length, piece = start[order], length[order], piece[order]
        steps = np.searchsorted(left[start], marks)
        by_left = np.argsort(left, kind="stable")
        places = np.searchsorted(left[by_left], marks)
        taken, chosen = np.ones(n, dtype=np.int32), self.byte_ids[data]
        value = np.zeros(n + 1)
        for k in range(len(steps) - 1):
            here = by_left[places[k]:places[k + 1]]
            after = lambda i, step: np.where(left[i] > step, value[np.minimum(i + step, n)], 0)
            value[here] = BYTE_SCORE + after(here, 1)
            s, l, p = (a[steps[k]:steps[k + 1]] for a in (start, length, piece))
            total = self.score[p] + after(s, l)
            np.maximum.at(value, s, total)
            won = total == value[s]
            taken[s[won]], chosen[s[won]] = l[won], self.ids[p[won]]
        return self._read_off(size, ends, taken, chosen)

    @staticmethod
    def _read_off(size: np.ndarray, ends: np.ndarray, taken: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, owner, found = ends - size, np.arange(len(size)), []
        while len(at):
            live = at < ends[owner]
            at, owner = at[live], owner[live]
            found.append((owner, chosen[at]))
            at = at + taken[at]
        owner, ids = (np.concatenate(f) for f in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int32))
        return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(size))

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The piece ids of each text, with a space put in front of it. Null and empty texts have none."""
        number: dict[str, int] = {}
        units = [[number.setdefault(u, len(number)) for u in UNIT.findall(" " + t)] if t else [] for t in texts]
        ids, counts = self.segment([u.encode() for u in number])
        chain = np.fromiter((u for own in units for u in own), dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(counts[chain])])
        text_ends = np.concatenate([[0], np.cumsum([len(own) for own in units], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(ends[text_ends].astype(np.int32)),
                                        pa.array(gather(ids, (np.cumsum(counts) - counts)[chain], counts[chain])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of piece ids, as binary; without the space that encoding puts in front."""
        pieces, counts = ids.flatten().to_numpy(), ids.value_lengths().fill_null(0).to_numpy()
        data = gather(self.joined, (np.cumsum(self.lengths) - self.lengths)[pieces], self.lengths[pieces])
        ends = np.concatenate([[0], np.cumsum(self.lengths[pieces])])[np.concatenate([[0], np.cumsum(counts)])]
        front = ends[:-1][np.diff(ends) > 0]
        front = front[data[front] == ord(" ")]
        kept = np.ones(len(data) + 1, dtype=np.int64)
        kept[front] = 0
        moved = np.concatenate([[0], np.cumsum(kept)])[ends].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(moved), pa.py_buffer(np.delete(data, front))])


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices of ``values`` with these starts and lengths, one after another."""
    ends = np.cumsum(lengths)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)]


def tokenize(docs: DataFrame, model: str, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text as piece ids.

    ``model`` is the path of a SentencePiece model file, read by the caller's process. Returns ``doc`` (a struct of the
    ``carry`` columns, all by default), ``n_tokens``, ``tokens`` and ``restored``: whether decoding the tokens gives the
    text back. Null and empty texts have no tokens. Repeated rows are encoded alike, and columns may have any name.
    """
    tokenizer = Tokenizer.load(model)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, size=4 * BLOCK):
                texts = block.column("text").fill_null("")
                ids = tokenizer.encode(texts.to_pylist())
                restored, at = [], 0
                for part in blocks(block, size=BLOCK // 2):  # decoding needs several numbers for each byte
                    own = part.column("text").fill_null("").cast(pa.binary())
                    restored.append(pc.equal(tokenizer.decode(ids.slice(at, len(own))), own))
                    at += len(own)
                yield pa.RecordBatch.from_arrays([block.column("doc"), ids.value_lengths(), ids, pa.concat_arrays(restored)], ["doc", "n_tokens", "tokens", "restored"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, StructType([rows.schema["doc"], StructField("n_tokens", IntegerType()),
                                                StructField("tokens", ArrayType(IntegerType())), StructField("restored", BooleanType())]))


def corpus_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The tokens of each document, by the model file given or ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    found = tokenize(docs, model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), carry=["doc_id"])
    return found.select("doc.doc_id", "n_tokens", "tokens", "restored")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens."""
    return corpus_tokens(read_corpus(spark, folder))
