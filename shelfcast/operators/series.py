"""Ordered-series features: lags, rolling statistics, trend, fills and supervised samples.

Every operator takes ``order_by`` (unique within a series) and ``partition_by``. With a series key the work is a
plain window partitioned by it, which Spark runs as one shuffle by series plus one sort; several features over the
same series share that shuffle and sort because Catalyst merges windows with the same specification. With an empty
``partition_by`` the order runs down the whole table, crossing series, and the work is spread over many tasks by
:mod:`shelfcast.operators.table_order` instead of a single-task window.

Frames count rows, not days, and include the current row. Values are read as DOUBLE. Infinities count as missing in statistics
and trends; lags and samples return them unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.operators import table_order

ROLLING_STATS = ("mean", "std", "min", "max")


def _value(column: str) -> Column:
    """The column as DOUBLE with NaN and infinities turned into NULL."""
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def _stored(column: str) -> Column:
    """The column as DOUBLE with NaN turned into NULL."""
    v = F.col(column).cast("double")
    return F.when(~F.isnan(v), v)


def series_window(partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])


def lag_exprs(w: WindowSpec, column: str, lags: Sequence[int], name: str = "{c}_lag_{k}") -> dict[str, Column]:
    """``column`` k rows earlier (a negative k reads ahead), as DOUBLE."""
    return {name.format(c=column, k=k): F.lag(_stored(column), k).over(w) for k in lags}


def rolling_exprs(w: WindowSpec, column: str, windows: Sequence[int], stats: Sequence[str] = ROLLING_STATS,
                  name: str = "{c}_rolling_{s}_{n}") -> dict[str, Column]:
    """Trailing statistics over this row and the ``n - 1`` before it, skipping missing values.

    ``std`` is the sample deviation (NULL below two values); every statistic is NULL when the frame has no value.
    Columns come out as each statistic for the first window, then for the next window, and so on.
    """
    fns = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    out = {}
    for n in windows:
        if n < 1:
            raise ValueError("rolling windows must be at least 1 row")
        frame = w.rowsBetween(1 - n, Window.currentRow)
        for s in stats:
            out[name.format(c=column, s=s, n=n)] = fns[s](_value(column)).over(frame)
    return out


def trend_expr(w: WindowSpec, column: str, window: int, position: Column, skip_missing: bool = False) -> Column:
    """Least-squares slope of ``column`` against row position over this row and the ``window - 1`` before it.

    NULL when the frame has fewer than two rows or any missing value; 0 for a constant frame. With ``skip_missing`` the
    slope runs through the values that are there, of which it needs two. ``position`` is any column that grows by one
    per row in the window's order (the slope does not depend on where it starts).
    """
    if window < 2:
        raise ValueError("a trend needs a window of at least 2 rows")
    frame = w.rowsBetween(1 - window, Window.currentRow)
    v = _value(column)
    known = F.count(v).over(frame)
    enough = known >= 2
    if not skip_missing:
        enough = enough & (known == F.count(F.lit(1)).over(frame))
    return F.when(enough, F.regr_slope(v, position).over(frame))


def with_lags(df: DataFrame, column: str, lags: Sequence[int] = (1, 7, 14, 30), order_by: Sequence[str] = ("date",),
              partition_by: Sequence[str] = (), name: str = "{c}_lag_{k}", **layout) -> DataFrame:
    """Add ``{c}_lag_{k}`` columns."""
    if partition_by:
        return df.select("*", *[c.alias(n) for n, c in lag_exprs(series_window(partition_by, order_by), column,
                                                                  lags, name).items()])
    reach = max([abs(k) for k in lags] + [0])
    return table_order.framed_features(
        df, order_by, lambda w: lag_exprs(w, column, lags, name), before=reach, after=reach,
        **layout).drop(table_order.POS)


def with_rolling(df: DataFrame, column: str, windows: Sequence[int] = (7, 14, 30),
                 stats: Sequence[str] = ROLLING_STATS, order_by: Sequence[str] = ("date",),
                 partition_by: Sequence[str] = (), name: str = "{c}_rolling_{s}_{n}", **layout) -> DataFrame:
    """Add trailing rolling statistics (see :func:`rolling_exprs`)."""
    if partition_by:
        w = series_window(partition_by, order_by)
        return df.select("*", *[c.alias(n) for n, c in rolling_exprs(w, column, windows, stats, name).items()])
    return table_order.framed_features(
        df, order_by, lambda w: rolling_exprs(w, column, windows, stats, name), before=max(windows) - 1,
        **layout).drop(table_order.POS)


def with_trend(df: DataFrame, column: str, window: int = 30, order_by: Sequence[str] = ("date",),
               partition_by: Sequence[str] = (), name: str = "{c}_trend", **layout) -> DataFrame:
    """Add the trailing least-squares slope (see :func:`trend_expr`)."""
    out_name = name.format(c=column)
    if partition_by:
        w = series_window(partition_by, order_by)
        pos = "__row_position"
        return (df.withColumn(pos, F.row_number().over(w))
                .withColumn(out_name, trend_expr(w, column, window, F.col(pos))).drop(pos))
    return table_order.framed_features(
        df, order_by, lambda w: {out_name: trend_expr(w, column, window, F.col(table_order.POS))},
        before=window - 1, **layout).drop(table_order.POS)


def fill_exprs(partition_by: Sequence[str], order_by: Sequence[str], columns: Sequence[str], forward: bool = True,
               backward: bool = False) -> dict[str, Column]:
    """Per-series fills: the nearest earlier non-NULL value, then optionally the nearest later one.

    The backward fill runs as a forward fill over the reversed order, so both stay linear in the series length
    (a frame reaching to the end of the partition would be evaluated anew for every row).
    """
    fwd = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc_nulls_last() for c in order_by]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rev = Window.partitionBy(*partition_by).orderBy(*[F.col(c).desc_nulls_first() for c in order_by]) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for c in columns:
        parts = [F.col(c)]
        if forward:
            parts.append(F.last(F.col(c), ignorenulls=True).over(fwd))
        if backward:
            parts.append(F.last(F.col(c), ignorenulls=True).over(rev))
        out[c] = F.coalesce(*parts)
    return out


def fill_gaps(df: DataFrame, columns: Sequence[str], order_by: Sequence[str] = ("date",),
              partition_by: Sequence[str] = (), forward: bool = True, backward: bool = False,
              **layout) -> DataFrame:
    """Fill NULLs in ``columns`` from neighbouring rows, keeping column order and types.

    Within each series when ``partition_by`` is given, else down the whole table (crossing series). Forward first;
    with ``backward`` the gaps left at the start take the nearest later value. An all-NULL column stays NULL.
    """
    if partition_by:
        filled = fill_exprs(partition_by, order_by, columns, forward, backward)
        return df.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])
    return table_order.fill_in_order(df, columns, order_by, forward=forward, backward=backward, **layout)


def complete_days(df: DataFrame, date: str, partition_by: Sequence[str], empty: dict[str, object],
                  flag: str = "has_row") -> DataFrame:
    """One row per series and calendar day, from the first to the last date of each series.

    ``date`` is a DATE, unique within a series. Each row brings forth the days up to the next row of its series, so one
    window does the work and no calendar is joined. On those days the columns in ``empty`` take the values given there,
    other columns are NULL, and ``flag`` is false.
    """
    following = F.lead(date).over(series_window(partition_by, [date]))
    last = F.coalesce(F.date_sub(following, 1), F.col(date))
    days = df.withColumn("__last", last).withColumn("__day", F.explode(F.sequence(F.col(date), F.col("__last"))))
    present = F.col("__day") == F.col(date)
    types = dict(df.dtypes)

    def on_day(c: str) -> Column:
        if c in partition_by:
            return F.col(c)
        if c == date:
            return F.col("__day").alias(c)
        return F.when(present, F.col(c)).otherwise(F.lit(empty.get(c)).cast(types[c])).alias(c)

    return days.select(*[on_day(c) for c in df.columns], present.alias(flag))


def sample_exprs(w: WindowSpec, columns: Sequence[str], lookback: int, lookahead: int) -> dict[str, Column]:
    """Inputs ``__x``, targets ``__y`` and a completeness flag for the sample starting at each row.

    For one column each element is an offset (``lead``) into the following rows: Spark evaluates offsets in constant
    time per row, whereas an aggregate over a moving frame (such as ``collect_list``) is rebuilt for every row. With
    several columns the vectors come from one ``collect_list`` of row structs over the sample's frame, because one
    offset per element and column makes a projection too large to compile quickly. Missing values stay in place
    either way.
    """
    span = lookback + lookahead
    if len(columns) == 1:
        value = _stored(columns[0])
        x = F.array(*[F.lead(value, k).over(w) for k in range(lookback)])
        y = F.array(*[F.lead(value, k).over(w) for k in range(lookback, span)])
    else:
        rows = F.collect_list(F.struct(*[_stored(c).alias(f"v{i}") for i, c in enumerate(columns)])).over(
            w.rowsBetween(Window.currentRow, span - 1))

        def vectors(part: Column) -> Column:
            return F.transform(part, lambda s: F.array(*[s[f"v{i}"] for i in range(len(columns))]))

        x = vectors(F.slice(rows, 1, lookback))
        y = vectors(F.slice(rows, lookback + 1, lookahead))
    return {"__x": x, "__y": y, "__complete": F.lead(F.lit(1), span - 1).over(w).isNotNull()}


def supervised_samples(df: DataFrame, columns: Sequence[str], lookback: int = 30, lookahead: int = 7,
                       order_by: Sequence[str] = ("date",), partition_by: Sequence[str] = (), **layout) -> DataFrame:
    """Cut each series into samples of ``lookback`` input rows followed by ``lookahead`` target rows, stride one.

    Output: the series key, ``sample_index`` (0-based start row), ``x`` and ``y``. With one column, x and y are
    ARRAY<DOUBLE>; with several, each element is the row's vector. Missing values keep their place. A series of n
    rows gives max(0, n - lookback - lookahead + 1) samples.
    """
    if lookback < 1 or lookahead < 1:
        raise ValueError("lookback and lookahead must be at least 1")
    span = lookback + lookahead
    if partition_by:
        w = series_window(partition_by, order_by)
        keys = list(partition_by)
        exprs = sample_exprs(w, columns, lookback, lookahead)
        out = df.select(*keys, (F.row_number().over(w) - 1).cast("long").alias("sample_index"),
                        *[c.alias(n) for n, c in exprs.items()])
    else:
        keys = []
        needed = list(dict.fromkeys(list(order_by) + list(columns)))
        out = table_order.framed_features(
            df.select(*needed), order_by, lambda w: sample_exprs(w, columns, lookback, lookahead),
            after=span - 1, **layout).withColumn("sample_index", F.col(table_order.POS).cast("long"))
    return out.where(F.col("__complete")).select(*keys, "sample_index", F.col("__x").alias("x"),
                                                 F.col("__y").alias("y"))
