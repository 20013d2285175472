"""Whole-table row order, computed in parallel.

Some operations follow one order across the whole table rather than within each series: lags, rolling frames and
fills that run from one store into the next, positional splits and samples cut from the whole table. A Spark window
without ``partitionBy`` does this in a single task. This module spreads that work over many tasks and keeps it
exact:

1. **Numbered ranges.** The table is range-partitioned once on the whole composite key, so a leading column with few
   values (one hot store) still splits evenly, sorted within each range, and written with a number that holds a row's
   range and its place in it.
2. **Exact positions.** The ranges are counted, and the counts added up give where each range starts. Joined back, they
   give every row's position in the whole table. Only this small table, one row for each range, has a window without
   partitions, and it never leaves Spark.
3. **Parts.** A part holds ``part_rows`` neighbouring positions. A frame that reaches ``before`` rows back or ``after``
   rows ahead gets copies of just those rows of the neighbouring parts, which are dropped once the frame is evaluated.
4. **Unbounded fills** need no copies: each part starts from the last value known in the parts before it. Parts are dealt out by
   range, so that a task sorts one or two of them, however large the table is.

The intermediate tables are written to the shared folder and deleted when the application ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.session import Scratch

POS = "__pos"
ROW, RANGE, START, PART, HALO = "__row", "__range", "__start", "__part", "__halo"

#: ``monotonically_increasing_id`` holds the partition above this bit and the place in the partition below it.
PLACE_BITS = 33

#: Tables are cut for all task slots, but not into smaller parts than this, which would cost more than they save.
MIN_SPREAD_ROWS = 50_000


@dataclass
class Ordered:
    """A table whose rows know their place: ``rows`` have ``POS``, the 0-based position in the whole table's order."""

    rows: DataFrame
    total: int
    part_rows: int
    scratch: Scratch

    def part_of(self, position: Column) -> Column:
        return F.call_function("div", position, F.lit(self.part_rows).cast("long"))


def in_order(df: DataFrame, order_by: Sequence[str], rows_per_part: int = 1_000_000, materialize: bool = True) -> Ordered:
    """Number all rows of ``df`` by ``order_by``, missing values last.

    ``df`` is read twice, so it is written first unless ``materialize`` is off because it is a cheap scan.
    """
    if not order_by:
        raise ValueError("order_by must name at least one column")
    scratch = Scratch(df.sparkSession, "table-order")
    if materialize:
        df = scratch.table(df, "input")
    total = df.count()
    slots = max(1, df.sparkSession.sparkContext.defaultParallelism)
    part_rows = max(1, min(int(rows_per_part), max(math.ceil(total / slots), MIN_SPREAD_ROWS)))
    keys = [F.col(c).asc_nulls_last() for c in order_by]
    ranged = df.repartitionByRange(max(1, math.ceil(total / part_rows)), *keys).sortWithinPartitions(*keys)
    rows = scratch.table(ranged.withColumn(ROW, F.monotonically_increasing_id()), "ordered")
    if materialize:
        scratch.drop("input")
    rows = rows.withColumn(RANGE, F.shiftright(ROW, PLACE_BITS))
    earlier = Window.orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(RANGE).agg(F.count(F.lit(1)).alias(START))
    starts = scratch.table(counts.select(RANGE, F.coalesce(F.sum(START).over(earlier), F.lit(0)).alias(START)), "starts")
    place = F.col(ROW).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    placed = rows.join(starts, RANGE).select(*df.columns, (F.col(START) + place).alias(POS))
    return Ordered(placed, total, part_rows, scratch)


def framed_features(df: DataFrame, order_by: Sequence[str],
                    build: Callable[[WindowSpec], dict[str, Column]], before: int = 0, after: int = 0,
                    rows_per_part: int = 1_000_000, materialize: bool = True) -> DataFrame:
    """Add window features over the whole table's order.

    ``build(w)`` returns named expressions over ``w``, a window already in the table's order; frames built from it may
    reach at most ``before`` rows back and ``after`` rows ahead. ``POS`` (the global position) is available to the
    expressions as a column. Returns every input row once with the new columns and ``POS``.
    """
    ordered = in_order(df, order_by, rows_per_part, materialize)
    position = F.col(POS)
    first = ordered.part_of(F.greatest(position - after, F.lit(0)))
    last = ordered.part_of(F.least(position + before, F.lit(ordered.total - 1)))
    copied = (ordered.rows.select("*", F.explode(F.sequence(first, last)).alias(PART))
              .withColumn(HALO, F.col(PART) != ordered.part_of(position)))
    features = build(Window.partitionBy(PART).orderBy(POS))
    return copied.select("*", *[c.alias(n) for n, c in features.items()]).where(~F.col(HALO)).drop(PART, HALO)


def fill_in_order(df: DataFrame, columns: Sequence[str], order_by: Sequence[str], forward: bool = True,
                  backward: bool = True, rows_per_part: int = 1_000_000, materialize: bool = True) -> DataFrame:
    """Fill NULLs in ``columns`` down the whole table: from the nearest earlier non-NULL value (forward), then,
    where there is none, from the nearest later one (backward). Column order and types are kept."""
    ordered = in_order(df, order_by, rows_per_part, materialize)
    rows = ordered.rows.withColumn(PART, ordered.part_of(F.col(POS)))

    def nearest(column: str, order: Column, end: int, partition: Sequence[str] = ()) -> Column:
        """The last known value up to ``end`` rows from here."""
        return F.last(column, ignorenulls=True).over(
            Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, end))

    edges, carried, within, around_it = [], [], {}, {}
    for i, c in enumerate(columns):
        known = F.when(F.col(c).isNotNull(), F.col(POS))
        around_it[c] = []
        if forward:
            within[c] = nearest(c, F.asc(POS), 0, [PART])
            edges.append(F.max_by(c, known).alias(f"__last{i}"))
            carried.append(nearest(f"__last{i}", F.asc(PART), -1).alias(f"__before{i}"))
            around_it[c].append(f"__before{i}")
        if backward:
            # After a forward fill only rows before the first known value are left, so the next one is the first of a part.
            within.setdefault(c, nearest(c, F.desc(POS), 0, [PART]))
            edges.append(F.min_by(c, known).alias(f"__first{i}"))
            carried.append(nearest(f"__first{i}", F.desc(PART), 0 if forward else -1).alias(f"__after{i}"))
            around_it[c].append(f"__after{i}")
    if not edges:
        return rows.select(*df.columns)
    around = ordered.scratch.table(rows.groupBy(PART).agg(*edges).select(PART, *carried), "around")
    parts = max(1, math.ceil(ordered.total / ordered.part_rows))
    near = rows.repartitionByRange(parts, PART).select(PART, *[within[c].alias(c) if c in within else F.col(c) for c in df.columns])
    return near.join(around, PART).select(*[F.coalesce(c, *around_it[c]).alias(c) if c in within else F.col(c) for c in df.columns])


def split_at_position(df: DataFrame, order_by: Sequence[str], cut: Callable[[int], int],
                      label: str = "split", first: str = "train", second: str = "test",
                      rows_per_part: int = 1_000_000, materialize: bool = True) -> DataFrame:
    """Label the first ``cut(n)`` rows of the whole table's order ``first`` and the rest ``second``."""
    ordered = in_order(df, order_by, rows_per_part, materialize)
    side = F.when(F.col(POS) < int(cut(ordered.total)), first).otherwise(second)
    return ordered.rows.withColumn(label, side).drop(POS)
