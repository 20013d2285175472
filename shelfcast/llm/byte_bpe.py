"""Byte-level BPE encoding in linear time, without replaying the merges, and decoding from a table of offsets.

A text is cut into words as the vocabulary's training did. A chain of tokens is what merging makes of a word exactly if
every two neighbours are what merging makes of their joined bytes. So the encoder takes the longest token at each place,
found by an Aho-Corasick automaton, and checks it against the token before in a table of pairs that go together. Where a
pair does not, it tries shorter tokens, then other ways to the same place; a place that turned out a dead end is not
tried again.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from shelfcast.llm.tables import read_corpus
from shelfcast.llm.text_arrays import BLOCK, blocks
from shelfcast.llm.tokens import gather

#: Kinds of characters.
LETTER, NUMBER, OTHER, SPACE = range(4)

#: What is cut off after an apostrophe that starts a word.
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")

#: Encoded words that a worker remembers.
REMEMBERED = 200_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files: itself if it has one, else one from U+0100 on."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def character_kinds() -> np.ndarray:
    """The kind of every code point, by the Unicode version that the tokenizers library has."""
    from tokenizers import Regex, normalizers

    points = [p for p in range(sys.maxunicode + 1) if not 0xD800 <= p < 0xE000]
    every = "".join(map(chr, points))
    kinds = np.full(sys.maxunicode + 1, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        marked = normalizers.Replace(Regex(pattern), "\0").normalize_str(every)
        kinds[np.array(points)[np.frombuffer(marked.encode("utf-32-le"), dtype=np.uint32) == 0]] = kind
    kinds[0] = OTHER
    return kinds


def read_vocabulary(path: str) -> dict:
    """What an encoder needs from a tokenizer file (JSON): the id and bytes of each token, the merges in order, the tokens
    that stand for themselves in a text, and the kinds of characters."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    letters, vocabulary = byte_letters(), found["model"]["vocab"]
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in found["model"]["merges"]]
    names = [*sorted(letters, key=letters.get), *map("".join, merges)]
    number = {name: i for i, name in enumerate(names)}
    if len(number) < len(names):
        raise ValueError("two merges make the same token")
    return {"ids": [vocabulary[name] for name in names], "texts": [bytes(map(letters.get, name)) for name in names],
            "parts": [(number[a], number[b]) for a, b in merges],
            "added": {t["content"]: t["id"] for t in found["added_tokens"]}, "kinds": character_kinds()}


def word_starts(codes: np.ndarray, kinds: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words start in texts that stand one after another; ``first`` is true where a text starts.

    A word is a run of letters, of numbers or of other characters, with the blank before it, or a run of white space
    without its last character if a word follows.
    """
    kind = kinds[codes]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:])
    start[last] = True
    start[last[codes[last] == ord(" ")] + 1] = False
    texts = np.cumsum(first)
    marks = np.flatnonzero((codes == ord("'")) & start)
    for ending in ENDINGS:
        at = marks[marks + len(ending) < len(codes)]
        at = at[texts[at + len(ending)] == texts[at]]
        for k, letter in enumerate(ending, 1):
            at = at[codes[at + k] == ord(letter)]
        start[at + 1] = False
        after = at + len(ending) + 1
        start[after[after < len(codes)]] = True
    return start


class Neighbours(dict):
    """Which pairs of tokens merging leaves side by side; a pair is settled when it is first asked for.

    Tokens are numbered by their merges: 0 to 255 are the bytes, then each merge makes the next token. Before the first
    token of a word stands -1, beside which any token may stand.
    """

    def __init__(self, merges: list[tuple[int, int]]):
        super().__init__()
        self.parts = [(t, t) for t in range(256)] + merges
        self.merged = {parts: 256 + i for i, parts in enumerate(merges)}

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = pair[0] < 0 or self.stay_apart(*pair)
        return self[pair]

    def stay_apart(self, left: int, right: int, before: int = sys.maxsize) -> bool:
        """Whether merging leaves two neighbours as they are, up to the merge that makes token ``before``.

        Takes back the merges beside the border, latest first. Had the pieces at the border a merge of their own that
        comes earlier than the one taken back, merging would have joined them.
        """
        while True:
            if self.merged.get((left, right), sys.maxsize) < before:
                return False
            if left < 256 and right < 256:
                return True
            if left > right:
                before, left = left, self.parts[left][1]
            else:  # of equal merges the one further left comes first
                before, right = right + 1, self.parts[right][0]


class Encoder(dict):
    """The ids of each word seen so far, as little-endian 32-bit numbers; a word that is missing is encoded."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.kinds, self.added = vocabulary["kinds"], vocabulary["added"]
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.ids = [i.to_bytes(4, "little") for i in vocabulary["ids"]]
        self.neighbours = Neighbours(vocabulary["parts"])
        texts = vocabulary["texts"]
        self.size = [len(t) for t in texts]
        # Some tokens never come out of merging, as their bytes merge otherwise.
        made = [True] * 256
        for token, (left, right) in enumerate(vocabulary["parts"], 256):
            made.append(made[left] and made[right] and self.neighbours.stay_apart(left, right, token))
        number = {text: t for t, text in enumerate(texts) if made[t]}
        self.shorter = [next((number[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in number), -1) for text in texts]
        # Read backwards, the longest token that ends at a place is the longest that starts there.
        self.automaton = ahocorasick.Automaton()
        for text, t in number.items():
            self.automaton.add_word(text[::-1].decode("latin-1"), t)
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> bytes:
        data = word.encode()
        size, shorter, neighbours = self.size, self.shorter, self.neighbours
        left = len(data)  # bytes that are still to be encoded
        longest = [-1] * (left + 1)  # by the bytes left, the longest token that can come next
        for end, token in self.automaton.iter(data[::-1].decode("latin-1")):  # at each end, the longest comes first
            if longest[end + 1] < 0:
                longest[end + 1] = token
        found, dead, token = [-1], bytearray(left + 1), longest[left]
        while left:
            before = found[-1]
            while token >= 0 and (dead[left - size[token]] or not neighbours[before, token]):
                token = shorter[token]
            if token >= 0:
                found.append(token)
                left -= size[token]
                token = longest[left]
            else:
                dead[left] = 1
                token = found.pop()
                left += size[token]
        ids = b"".join([self.ids[t] for t in found[1:]])
        if len(data) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def words(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The words of all texts, and how many each text has."""
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        joined, ends = "".join(texts), np.cumsum(sizes)
        if not joined:
            return [], np.zeros(len(texts), dtype=np.int64)
        first = np.zeros(len(joined), dtype=bool)
        first[(ends - sizes)[sizes > 0]] = True
        places = np.flatnonzero(word_starts(np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32), self.kinds, first))
        counts = np.diff(np.searchsorted(places, np.concatenate([[0], ends])))
        bounds = [*places.tolist(), len(joined)]
        return [joined[a:b] for a, b in zip(bounds, bounds[1:])], counts

    def long_text(self, text: str, window: int = BLOCK) -> Iterator[str]:
        """The words of one text, found in windows. The last words of a window may go on behind it, so they start the next."""
        at, size = 0, window
        while at < len(text):
            words, _ = self.words([text[at:at + size]])
            if at + size < len(text):
                left = 0
                while words and left < 4:
                    left += len(words.pop())
            size = window if words else 2 * size
            for word in words:
                at += len(word)
                yield word

    def encode(self, texts: list[str], added: bool = True) -> pa.ListArray:
        """The ids of each text. Without ``added``, the names of added tokens are ordinary text."""
        pieces, owner = [], []  # what is to be encoded: a text, or an added token as its id
        for i, text in enumerate(texts):
            at = 0
            for match in self.special.finditer(text) if added and self.special else ():
                pieces += [text[at:match.start()], self.added[match[0]]]
                owner += [i, i]
                at = match.end()
            pieces.append(text[at:] if at else text)
            owner.append(i)
        short = [p if isinstance(p, str) and len(p) <= BLOCK else "" for p in pieces]
        words, counts = self.words(short)
        ids = list(map(self.__getitem__, words))
        if any(p is not q for p, q in zip(pieces, short)):
            chains, at = [], 0
            for piece, count in zip(pieces, counts.tolist()):
                chain = ids[at:at + count]
                at += count
                if isinstance(piece, int):
                    chain = [piece.to_bytes(4, "little")]
                elif len(piece) > BLOCK:
                    chain = [b"".join(map(self.__getitem__, self.long_text(piece)))]
                chains.append(chain)
            ids, counts = [i for chain in chains for i in chain], np.array([len(chain) for chain in chains])
        sizes = np.concatenate([[0], np.cumsum(np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // 4)])
        ends = sizes[np.cumsum(np.bincount(owner, weights=counts, minlength=len(texts)).astype(np.int64))] if texts else []
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                                        pa.array(np.frombuffer(b"".join(ids), dtype="<i4")))


class Decoder:
    """The bytes of all tokens one after another, and where those of each id start."""

    def __init__(self, vocabulary: dict):
        texts = dict(zip(vocabulary["ids"], vocabulary["texts"])) | {i: t.encode() for t, i in vocabulary["added"].items()}
        every = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in every])])
        self.joined = np.frombuffer(b"".join(every), dtype=np.uint8)

    def lengths(self, ids: np.ndarray) -> np.ndarray:
        return self.offsets[ids + 1] - self.offsets[ids]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that are not UTF-8 become U+FFFD."""
        found = []
        for chain in ids:
            own = chain.values.to_numpy() if chain.is_valid else np.zeros(0, dtype=np.int32)
            parts = [gather(self.joined, self.offsets[part], self.lengths(part)).tobytes()
                     for part in np.array_split(own, len(own) // BLOCK + 1)]
            found.append(b"".join(parts).decode("utf-8", "replace"))
        return pa.array(found, pa.string())


def once(shared: Broadcast, make: type) -> object:
    """``make`` of a broadcast dictionary, made once in each Python worker and kept for its later tasks."""
    return shared.value.get(make.__name__) or shared.value.setdefault(make.__name__, make(shared.value))


def encode_texts(docs: DataFrame, model: str, carry: list[str] | None = None, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with its text as token ids, and decoded again.

    ``model`` is the path of a byte-level BPE tokenizer file, read by the caller's process. Returns ``doc`` (a struct of the
    ``carry`` columns, all by default), ``n_tokens``, ``tokens`` and ``decoded``. The name of an added token in a text
    becomes that token. Null and empty texts have no tokens, and decode to an empty text. Repeated rows are encoded alike,
    and columns may have any name. A long text is worked on in windows; only its ids and the text itself are held whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = once(shared, Encoder), once(shared, Decoder)
        for batch in batches:
            for block in blocks(batch):
                ids = encoder.encode(block.column("text").fill_null("").to_pylist())
                yield pa.RecordBatch.from_arrays([block.column("doc"), ids.value_lengths().cast(pa.int64()), ids, decoder.decode(ids)],
                                                 ["doc", "n_tokens", "tokens", "decoded"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(encoded, StructType([rows.schema["doc"], StructField("n_tokens", LongType()),
                                                StructField("tokens", ArrayType(IntegerType())), StructField("decoded", StringType())]))


@F.arrow_udf(StringType())
def ids_digest(tokens: pa.Array) -> pa.Array:
    """The SHA-256 digest of each list of ids, written as little-endian 32-bit numbers."""
    from hashlib import sha256

    return pa.array([sha256(own.values.to_numpy().astype("<u4").tobytes()).hexdigest() for own in tokens])


def document_bpe_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """The number of tokens of each document, and digests of its ids and of the decoded text. The tokenizer file is the one
    given or ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = encode_texts(read_corpus(spark, folder), model, carry=["doc_id"])
    return found.select("doc.doc_id", "n_tokens", ids_digest("tokens").alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
