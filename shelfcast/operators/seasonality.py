"""Yearly patterns of weekly series: decomposition into trend, season and remainder, and shifts of level or season."""

from __future__ import annotations

import numpy as np

#: Weeks after which a yearly pattern repeats.
YEAR = 52


def decomposition(weeks: np.ndarray, reach: float = 40.0) -> tuple[np.ndarray, np.ndarray]:
    """The matrices that make the trend, and the season from what the trend leaves, of a series known at ``weeks``.

    The trend at a row is the value of a line fitted to the series without its season by weighted least squares, where weights
    fall from 1 to 0 over ``reach`` weeks. The season is the mean of the series without its trend over all rows at the same
    place in the year, minus its mean over all rows. Each is defined by the other, so both follow from one linear system. It
    depends on the weeks alone, and series with the same weeks share it.
    """
    n = len(weeks)
    apart = weeks[None, :] - weeks[:, None]
    weight = np.clip(1 - (np.abs(apart) / reach) ** 3, 0, None) ** 3
    s0, s1, s2 = (np.sum(weight * apart ** k, axis=1, keepdims=True) for k in range(3))
    spread = s0 * s2 - s1 ** 2
    line = spread > 1e-9 * s0 ** 2  # a row without neighbours has no slope, only a value
    smooth = weight * np.where(line, (s2 - s1 * apart) / np.where(line, spread, 1), 1 / s0)
    place = np.floor(weeks) % YEAR
    season = (place[None, :] == place[:, None]).astype(float)
    season /= season.sum(axis=1, keepdims=True)
    season -= season.mean(axis=0, keepdims=True)
    left, right = np.eye(n) - smooth @ season, smooth - smooth @ season
    trend = np.linalg.solve(left, right) if np.linalg.cond(left) < 1e9 else np.linalg.lstsq(left, right, rcond=None)[0]
    return trend, season


def decompose(weeks: np.ndarray, values: np.ndarray, offsets: np.ndarray, least: int = 2 * YEAR) -> tuple[np.ndarray, np.ndarray]:
    """Trend and season of each series with at least ``least`` known values; NaN elsewhere and at missing values."""
    trends, seasons = np.full(len(values), np.nan), np.full(len(values), np.nan)
    known, shared = ~np.isnan(values) & ~np.isnan(weeks), {}
    for start, end in zip(offsets[:-1], offsets[1:]):
        rows = start + np.flatnonzero(known[start:end])
        if len(rows) < least:
            continue
        key = weeks[rows].tobytes()
        if key not in shared:
            if len(shared) >= 50:
                shared.clear()
            shared[key] = decomposition(weeks[rows])
        trend, season = shared[key]
        trends[rows] = trend @ values[rows]
        seasons[rows] = season @ (values[rows] - trends[rows])
    return trends, seasons


def segment_misfits(weeks: np.ndarray, values: np.ndarray, least: int) -> np.ndarray:
    """``misfits[i, j]``: the squared errors of the best level and yearly wave for the values from i to j - 1, infinite for fewer
    than ``least`` values."""
    n = len(values)
    angle = 2 * np.pi * weeks / YEAR
    waves = np.stack([np.ones(n), np.sin(angle), np.cos(angle), values], axis=1)
    sums = np.concatenate([np.zeros((1, 4, 4)), np.cumsum(waves[:, :, None] * waves[:, None, :], axis=0)])
    start, end = np.triu_indices(n + 1, least)
    inner = sums[end] - sums[start]
    products = inner[:, :3, 3]
    fitted = np.einsum("ki,ki->k", products, (np.linalg.pinv(inner[:, :3, :3], hermitian=True) @ products[:, :, None])[:, :, 0])
    misfits = np.full((n + 1, n + 1), np.inf)
    misfits[start, end] = np.maximum(inner[:, 3, 3] - fitted, 0.0)
    return misfits


def shifts(weeks: np.ndarray, values: np.ndarray, least: int = 26, strictness: float = 8.0) -> tuple[np.ndarray, np.ndarray]:
    """Cuts one series where its level or season shifts: where each segment starts, and the values as used.

    Values beyond the quartile fences are moved to the fence. Each segment has its own level and yearly wave, and at least
    ``least`` values. The cut has the smallest sum of squared errors plus a price for each segment, which grows with the usual
    difference of neighbouring values; of equal cuts, that with fewest segments. The best cut up to each row extends the best cut
    up to an earlier one.
    """
    q1, q3 = np.quantile(values, [0.25, 0.75])
    values = np.clip(values, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    n = len(values)
    if n < 2 * least:
        return np.zeros(1, dtype=int), values
    centred = values - values.mean()
    price = strictness * np.log(n) * (np.median(np.abs(np.diff(values))) / 0.954) ** 2
    misfits = segment_misfits(weeks, centred, least)
    equal = 1e-10 * np.sum(centred ** 2)
    cost, segments, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[0] = 0.0
    for end in range(least, n + 1):
        costs = cost[:end] + misfits[:end, end] + price
        best = np.flatnonzero(costs <= costs.min() + equal)
        before[end] = best[np.argmin(segments[best])]
        cost[end], segments[end] = costs[before[end]], segments[before[end]] + 1
    starts = [before[n]]
    while starts[-1]:
        starts.append(before[starts[-1]])
    return np.array(starts[::-1]), values
