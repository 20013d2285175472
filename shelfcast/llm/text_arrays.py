"""Words and shingles of whole Arrow columns of text as numpy arrays, without a Python step for each word or text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on together. A longer text is a block of its own.
BLOCK = 2 << 20

_CODES = np.zeros(256, dtype=np.uint8)
for _byte in range(256):
    if chr(_byte).isascii() and chr(_byte).isalnum() or _byte >= 0x80:
        _CODES[_byte] = ord(chr(_byte).lower()) if _byte < 0x80 else _byte

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base modulo 2^64, and of its inverse."""
    size = max(BLOCK, 1 << int(n).bit_length())
    if size not in _powers:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        _powers[size] = tuple(np.concatenate([[np.uint64(1)], np.cumprod(np.full(size, b, dtype=np.uint64))]) for b in (_BASE, inverse))
    return _powers[size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each text starts and the last one ends; null is empty."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text: str = "text", size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``size`` bytes of text, or one text."""
    if not batch.num_rows:
        return
    _, offsets = flat(batch.column(text))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word, A to Z lower-cased, and the first word of each text plus the end of the last."""
    data, offsets = flat(texts)
    n = len(data)
    codes = _CODES[data]
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = codes != 0
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < n)]  # a word never runs from one text into the next
    first[edge] |= inside[edge + 1]
    last[edge - 1] |= inside[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = powers(n)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power[:n])])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, values: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each run of ``size`` words, the number of its text, and the mean of its words' ``values``.

    A text of fewer words is one shingle; a text without words has none.
    """
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, np.minimum(counts, 1)))
    runs = np.bincount(text, minlength=len(counts))
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(bounds[:-1], runs)
    length = np.minimum(counts, size)[text]
    hashes, total = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.float32)
    short = length < size
    for k in range(size):
        here = np.minimum(at + k, len(words) - 1)
        there = ~short | (k < length)
        hashes += np.where(there, words[here] * factors[k], 0).astype(np.uint64)
        total += np.where(there, values[here], 0)
    return mix(hashes), text, total / length
