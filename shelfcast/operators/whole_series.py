"""Work on whole series at once, for recursions and fits that no window expression can state.

Spark brings each series into one task, in order. A task goes through its series in blocks of many, so that numpy works on
all of a block together: a recursion takes one step for each row of the longest series, not for each row of the block. A
series must fit in memory; one with a row for each day of a century has 36,525 rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Rows that are worked on together. A longer series is a block of its own.
BLOCK_ROWS = 100_000


def map_series(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], function: Callable[[pa.Table, np.ndarray], pa.Table],
               schema: StructType | str, rows: int = BLOCK_ROWS) -> DataFrame:
    """``function`` of all series of ``df``, a block of whole series at a time.

    It gets a table sorted by ``keys`` and ``order_by``, and where each series starts and the last one ends. NULL is a key of its
    own.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, offsets in series_blocks(batches, keys, rows):
            yield from function(block, offsets).to_batches()

    ordered = [F.col(c).asc_nulls_last() for c in (*keys, *order_by)]
    return df.repartition(*keys).sortWithinPartitions(*ordered).mapInArrow(mapped, schema)


def series_blocks(batches: Iterator[pa.RecordBatch], keys: Sequence[str], rows: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches as tables of whole series, with the offsets of the series."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            starts = series_starts(table, keys)
            if len(starts) > 1:
                yield table.slice(0, starts[-1]), starts
                table = table.slice(starts[-1])
            held = table.to_batches()
    if sum(b.num_rows for b in held):
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, np.append(series_starts(table, keys), table.num_rows)


def series_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for key in keys:
        here, before = table[key].slice(1), table[key].slice(0, table.num_rows - 1)
        unequal = pc.or_(pc.fill_null(pc.not_equal(here, before), False), pc.xor(pc.is_null(here), pc.is_null(before)))
        new[1:] |= unequal.to_numpy()
    return np.flatnonzero(new)


def in_step(offsets: np.ndarray, backward: bool = False) -> Iterator[np.ndarray]:
    """The rows of all series step by step: their first rows, then their second rows, and so on, or from their last rows back.

    Longer series come first, so the rows of a step continue the series of as many first rows of the step before.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    sizes = sizes[order]
    first = offsets[1:][order] - 1 if backward else offsets[:-1][order]
    for step in range(sizes[0] if len(sizes) else 0):
        going = np.searchsorted(-sizes, -step)
        yield first[:going] - step if backward else first[:going] + step


def numbers(table: pa.Table, column: str) -> np.ndarray:
    """A numeric column as floating-point numbers, NaN where it is NULL."""
    return pc.cast(table[column], pa.float64()).to_numpy()


def with_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """The table with more columns, NULL where they are NaN."""
    for name, values in columns.items():
        table = table.append_column(name, pa.array(values, from_pandas=True))
    return table
