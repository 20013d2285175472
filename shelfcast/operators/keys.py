"""Search for the column sets that identify the rows of a table."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.session import Scratch

#: Standard error of estimated counts. A set is only counted exactly if its estimate, plus six errors, could make it a key.
ERROR = 0.02

#: Column sets that one job counts exactly.
TOGETHER = 8


def estimated_combinations(df: DataFrame, sets: Sequence[tuple[str, ...]]) -> list[int]:
    """About how many different combinations of values each column set has, from one pass with a small sketch for each set."""
    marks = [F.struct(F.lit(i).alias("i"), F.xxhash64(*[x for c in own for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())]).alias("h"))
             for i, own in enumerate(sets)]
    found = df.select(F.explode(F.array(*marks)).alias("m")).groupBy("m.i").agg(F.approx_count_distinct("m.h", ERROR)).collect()
    return [count for _, count in sorted(found)]


def exact_combinations(df: DataFrame, sets: Sequence[tuple[str, ...]]) -> list[int]:
    counts: list[int] = []
    for start in range(0, len(sets), TOGETHER):
        counts += df.agg(*[F.count_distinct(F.struct(*[F.col(f"`{c}`") for c in own])) for own in sets[start:start + TOGETHER]]).first()
    return counts


def smallest_hitting(edges: Iterable[frozenset[str]]) -> set[frozenset[str]]:
    """The smallest sets that share a column with each of ``edges``."""
    found = {frozenset()}
    for edge in edges:
        grown = {own | {c} for own in found if not own & edge for c in edge} | {own for own in found if own & edge}
        found = {own for own in grown if not any(other < own for other in grown)}
    return found


def minimal_keys(df: DataFrame, columns: Sequence[str], tolerance: float = 0.01) -> list[tuple[tuple[str, ...], int, bool]]:
    """The smallest sets of ``columns`` that identify the rows of ``df``: the set, how many rows repeat an earlier combination, and
    whether any of the set's columns has a NULL.

    Rows equal in all columns of ``df`` count once, and a key may repeat in at most the share ``tolerance`` of them. NULL equals NULL and
    NaN equals NaN.

    Most column sets are never looked at. Every set within one that is no key is no key either, so a key has a column outside each
    of the largest sets that are none. The smallest such sets are tried. What turns out to be no key is grown until it is a
    largest one, and the search ends when all tried sets are keys. Only counts reach the driver.
    """
    columns = list(columns)
    rows = df.distinct().count()
    if not rows:
        return []
    allowed = math.floor(tolerance * rows + 1e-6)
    scratch = Scratch(df.sparkSession, "keys")
    values = scratch.table(df.select(*[F.col(f"`{c}`") for c in columns]).distinct(), "values")
    nulls = dict(zip(columns, values.agg(*[F.bool_or(F.col(f"`{c}`").isNull()) for c in columns]).first()))
    repeated: dict[frozenset[str], int] = {frozenset(): rows - 1}  # of exactly counted sets
    others: set[frozenset[str]] = set()  # sets that are no keys

    def is_key(own: frozenset[str]) -> bool:
        return any(own >= known for known, count in repeated.items() if count <= allowed)

    def settle(sets: Iterable[frozenset[str]]) -> None:
        """Find out which of the sets are keys, as far as it does not follow from others."""
        open_sets = sorted({own for own in sets if own not in repeated and not any(own <= other for other in others)}, key=sorted)
        if open_sets:
            names = [tuple(c for c in columns if c in own) for own in open_sets]
            estimates = estimated_combinations(values, names)
            near = {own for own, count in zip(open_sets, estimates) if count * (1 + 6 * ERROR) >= rows - allowed}
            others.update(own for own in open_sets if own not in near)
            # Counting shuffles the table, so the smallest sets go first: whatever holds a key is one, and needs no count.
            while near := {own for own in near if own not in repeated and not is_key(own) and not any(own <= other for other in others)}:
                smallest = sorted((own for own in near if not any(other < own for other in near)), key=sorted)
                counts = exact_combinations(values, [tuple(c for c in columns if c in own) for own in smallest])
                repeated.update((own, rows - count) for own, count in zip(smallest, counts))
                others.update(own for own in smallest if repeated[own] > allowed)

    if rows - 1 > allowed:
        others.add(frozenset())
    largest: set[frozenset[str]] = set()
    while True:
        tried = smallest_hitting([frozenset(columns) - own for own in largest])
        settle(tried)
        growing = {own: columns for own in tried if not is_key(own)}
        if not growing:
            break
        while growing:
            # Columns are added one after another; a set is no key up to some column, which is then left out.
            chains = {own: [own | set(left[:k]) for k in range(1, len(left) + 1)] for own, left in growing.items()}
            settle(grown for chain in chains.values() for grown in chain if not is_key(grown))
            following = {}
            for own, chain in chains.items():
                kept = sum(not is_key(grown) for grown in chain)
                last, left = own | set(growing[own][:kept]), growing[own][kept + 1:]
                if left:
                    following[last] = left
                else:
                    largest.add(last)
            growing = following
    scratch.drop("values")
    found = sorted(tuple(c for c in columns if c in own) for own in tried)
    return [(own, repeated[frozenset(own)], any(nulls[c] for c in own)) for own in sorted(found, key=len)]
