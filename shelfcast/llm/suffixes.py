"""Suffix arrays with numpy: which windows of a byte string occur more than once."""

from __future__ import annotations

import numpy as np


def packed(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; past the end stand zeros."""
    words = data.astype(np.uint64)
    for width in (1, 2, 4):
        after = np.zeros_like(words)
        after[:-width] = words[width:]
        words = words << np.uint64(8 * width) | after
    return words


def suffix_array(words: np.ndarray, reach: int) -> np.ndarray:
    """The positions in the order of what follows them, compared over at least ``reach`` bytes.

    Larsson-Sadakane refinement: suffixes are sorted by their first eight bytes, and each turn sorts only the groups
    that are still tied, by the ranks of what follows, which doubles the length compared.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    heads = np.ones(n, dtype=bool)
    heads[1:] = words[order[1:]] != words[order[:-1]]
    rank = np.zeros(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    length = 8
    while length < reach:
        tied = np.flatnonzero(~heads | ~np.append(heads[1:], True))
        if not len(tied):
            break
        at = order[tied]
        after = np.where(at + length < n, rank[np.minimum(at + length, n - 1)] + 1, 0)
        key = rank[at] << 32 | after
        sorting = np.argsort(key, kind="stable")
        order[tied], key = at[sorting], key[sorting]
        heads[tied[1:]] = key[1:] != key[:-1]
        rank[order[tied]] = np.maximum.accumulate(np.where(heads[tied], tied, 0))
        length *= 2
    return order


def common_prefixes(words: np.ndarray, order: np.ndarray, limit: int, lane: int = 256) -> np.ndarray:
    """For each place in ``order``, the bytes shared with the place before, up to ``limit``.

    Kasai's rule: a position shares at most one byte less with its predecessor than the position before it did. Lanes
    of neighbouring positions advance side by side. Below ``limit`` a result may be up to seven bytes short.
    """
    n = len(order)
    before = np.full(n, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, dtype=np.int64)
    starts = np.arange(0, n, lane)
    length = np.zeros(len(starts), dtype=np.int64)
    for step in range(min(lane, n)):
        at = starts[starts + step < n] + step
        length = np.maximum(length[:len(at)] - 1, 0)
        length[before[at] < 0] = 0
        growing = np.flatnonzero((length < limit) & (before[at] >= 0))
        while len(growing):
            offset = np.minimum(length[growing], limit - 8)
            a, b = at[growing] + offset, before[at[growing]] + offset
            inside = np.maximum(a, b) + 8 <= n
            growing, offset = growing[inside], offset[inside]
            equal = words[a[inside]] == words[b[inside]]
            growing = growing[equal]
            length[growing] = offset[equal] + 8
            growing = growing[length[growing] < limit]
        shared[at] = length
    return shared[order]


def repeated_windows(data: np.ndarray, size: int) -> np.ndarray:
    """For each position, whether the ``size`` bytes from it on also start somewhere else."""
    found = np.zeros(len(data), dtype=bool)
    if len(data) > size:
        words = packed(data)
        order = suffix_array(words, size)
        equal = common_prefixes(words, order, size) >= size
        found[order[equal]] = True
        found[order[np.flatnonzero(equal) - 1]] = True
    return found
