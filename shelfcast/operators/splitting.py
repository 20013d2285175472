"""Chronological train/test splits by row position."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators import table_order


def _check(test_size: float) -> None:
    if not 0.0 <= test_size <= 1.0:
        raise ValueError("test_size must lie in [0, 1]")


def split_per_series(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str] = ("date",),
                     test_size: float = 0.2, label: str = "split") -> DataFrame:
    """Label the first ``floor(n * (1 - test_size))`` rows of each series 'train' and the rest 'test'.

    The cut is computed in double precision, so a series of 90 rows at 0.3 keeps 62 training rows. Row numbers and
    series sizes come from one window over one shuffle by series.
    """
    _check(test_size)
    w = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    n = F.count(F.lit(1)).over(Window.partitionBy(*partition_by))
    rn = F.row_number().over(w) - 1
    keep = F.floor(n.cast("double") * F.lit(1.0 - test_size))
    return df.withColumn(label, F.when(rn < keep, F.lit("train")).otherwise(F.lit("test")))


def split_whole_table(df: DataFrame, order_by: Sequence[str], test_size: float = 0.2, label: str = "split",
                      **layout) -> DataFrame:
    """Label the first ``floor(n * (1 - test_size))`` rows of the whole table's order 'train', the rest 'test'.

    One date can land on both sides. Rows are numbered in parallel; see
    :func:`shelfcast.operators.table_order.split_at_position`.
    """
    _check(test_size)
    return table_order.split_at_position(df, order_by, lambda n: math.floor(n * (1.0 - test_size)), label=label,
                                         **layout)
