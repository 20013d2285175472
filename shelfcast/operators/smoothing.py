"""Levels of series that change with time: running from the past, or estimated from both sides of a gap."""

from __future__ import annotations

import numpy as np

from shelfcast.operators.whole_series import in_step


def running_level(values: np.ndarray, offsets: np.ndarray, level_weight: float = 0.3, trend_weight: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """The exponentially weighted level and trend of each series after each of its rows (Holt's linear method).

    Both start at the first known value, with no trend. A missing value (NaN) moves the level on by the trend. Rows before the
    first known value have neither.
    """
    levels, trends = np.full(len(values), np.nan), np.full(len(values), np.nan)
    level = trend = np.full(len(offsets) - 1, np.nan)
    for rows in in_step(offsets):
        value, level, trend = values[rows], level[:len(rows)], trend[:len(rows)]
        known, begun = ~np.isnan(value), ~np.isnan(level)
        expected = level + trend
        moved = np.where(known, level_weight * value + (1 - level_weight) * expected, expected)
        trend = np.where(known, np.where(begun, trend_weight * (moved - level) + (1 - trend_weight) * trend, 0.0), trend)
        level = np.where(begun | ~known, moved, value)
        levels[rows], trends[rows] = level, trend
    return levels, trends


def filled_gaps(values: np.ndarray, offsets: np.ndarray, stiffness: float = 10.0) -> tuple[np.ndarray, np.ndarray]:
    """Missing values (NaN) of each series estimated from the known ones before and after, and the estimates' standard errors.

    The estimates are levels that make the squared distances to the known values, plus ``stiffness`` times the squared steps from
    row to row, as small as possible. Two passes find them: each row gets what the rows before it say about its level, then
    what the rows after it say, as a weight and a weighted sum. Known values stay and have error 0. The error needs two known
    values; without any, nothing is filled.
    """
    known = ~np.isnan(values)
    weight, total = known.astype(float), np.where(known, values, 0.0)
    for backward in (False, True):
        heard_weight = heard_total = np.zeros(len(offsets) - 1)
        for rows in in_step(offsets, backward):
            heard_weight, heard_total = heard_weight[:len(rows)], heard_total[:len(rows)]
            own_weight, own_total = known[rows] + heard_weight, np.where(known[rows], values[rows], 0.0) + heard_total
            weight[rows] += heard_weight
            total[rows] += heard_total
            passed = stiffness / (stiffness + own_weight)
            heard_weight, heard_total = own_weight * passed, own_total * passed
    with np.errstate(invalid="ignore", divide="ignore"):
        level = total / weight
        series = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        steps = np.diff(level, prepend=np.nan)
        steps[offsets[:-1]] = 0.0
        misfit = np.bincount(series, np.where(known, (values - level) ** 2, 0.0) + stiffness * steps ** 2, len(offsets) - 1)
        count = np.bincount(series, known, len(offsets) - 1)
        spread = np.where(count >= 2, misfit / (count - 1), np.nan)[series]
        return np.where(known, values, level), np.where(known, 0.0, np.sqrt(spread / weight))


def median_slopes(values: np.ndarray, offsets: np.ndarray, window: int = 30) -> np.ndarray:
    """The median slope between any two known values among each row and the ``window`` - 1 rows before it, per row (Theil and Sen's).

    Up to a quarter of the values can be far off without moving it much. NaN with fewer than two known values.
    """
    starts = np.repeat(offsets[:-1], np.diff(offsets))
    first, second = np.triu_indices(window, 1)
    found = np.full(len(values), np.nan)
    for rows in np.array_split(np.arange(len(values)), len(values) * len(first) // 5_000_000 + 1):
        at = rows[:, None] - np.arange(window)
        frame = np.where(at >= starts[rows][:, None], values[np.maximum(at, 0)], np.nan)
        slopes = np.sort((frame[:, first] - frame[:, second]) / (second - first), axis=1)  # NaN comes last
        count = np.sum(~np.isnan(slopes), axis=1)
        middle = [np.take_along_axis(slopes, np.maximum(count - 1 + k, 0)[:, None] // 2, axis=1)[:, 0] for k in (0, 1)]
        found[rows] = np.where(count > 0, (middle[0] + middle[1]) / 2, np.nan)
    return found
