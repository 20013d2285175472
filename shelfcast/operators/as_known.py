"""Features from what was known at the time: rows that arrived later, and corrections, must not show in earlier rows."""

from __future__ import annotations

import numpy as np


def known_spans(dates: np.ndarray, loaded: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From which day on each version of a row counts, and on which day a later version takes its place.

    Versions are sorted by ``keys``, ``dates`` and the time of loading. All are whole days; a version loaded during a day is known
    from the next one on, and never before the day after its own date.
    """
    known = np.maximum(loaded, dates) + 1
    until = np.full(len(dates), np.iinfo(np.int64).max)
    same = (keys[1:] == keys[:-1]) & (dates[1:] == dates[:-1])
    until[:-1][same] = known[1:][same]
    return known, until


def features_as_known(series: np.ndarray, dates: np.ndarray, loaded: np.ndarray, values: np.ndarray, lags: tuple[int, ...] = (1, 7),
                      means: tuple[int, ...] = (7, 30)) -> dict[str, np.ndarray]:
    """For each date of each series: how many earlier dates were known when it began, the last of them, the values ``lags`` known
    dates back, and the means of the known values (not NaN) over the last ``means`` known dates.

    Rows are versions, sorted by series, date and loading; days are whole numbers. Returns one entry for the last version of each
    date, with its row number as ``row``. Nearly all of the last dates are known after a few days, so a look at the rows just
    before finds enough known ones; where it does not, it reaches further back.
    """
    known, until = known_spans(dates, loaded, series)
    rows = np.flatnonzero(np.append((series[1:] != series[:-1]) | (dates[1:] != dates[:-1]), True)) if len(dates) else np.zeros(0, dtype=int)
    starts = np.searchsorted(series, series[rows])
    # Versions whose time begins, less those whose time ends, by the morning of each date.
    span, live = np.int64(1) << 32, known < until
    begun = np.sort(series[live] * span + known[live])
    ended = np.sort((series * span + np.minimum(until, span // 2 - 1))[live])
    mornings, first = series[rows] * span + dates[rows], series[rows] * span - span // 2
    count = (np.searchsorted(begun, mornings, "right") - np.searchsorted(begun, first)
             - np.searchsorted(ended, mornings, "right") + np.searchsorted(ended, first))
    found = {"row": rows, "known_days": count, "last": np.full(len(rows), np.nan),
             **{f"lag_{k}": np.full(len(rows), np.nan) for k in lags}, **{f"mean_{n}": np.full(len(rows), np.nan) for n in means}}
    most = max(*lags, *means)
    reach, left = most + 10, np.flatnonzero(count > 0)
    while len(left):
        further = []
        for part in np.array_split(left, len(left) * reach // 5_000_000 + 1):
            at = rows[part][:, None] - np.arange(1, reach + 1)
            inside = at >= starts[part][:, None]
            at = np.maximum(at, 0)
            day = dates[rows[part]][:, None]
            use = inside & (known[at] <= day) & (until[at] > day)
            place = np.cumsum(use, axis=1)  # 1 for the latest known date
            full = place[:, -1] >= np.minimum(count[part], most)
            further.append(part[~full])
            part, at, use, place = part[full], at[full], use[full], place[full]
            pick = lambda k: np.where(use & (place == k), at, -1).max(axis=1, initial=-1)
            latest = pick(1)
            found["last"][part] = dates[latest]
            for k in lags:
                row = pick(k)
                found[f"lag_{k}"][part] = np.where(row >= 0, values[row], np.nan)
            for n in means:
                own = np.where(use & (place <= n), values[at], np.nan)
                number = np.sum(~np.isnan(own), axis=1)
                found[f"mean_{n}"][part] = np.where(number > 0, np.nansum(own, axis=1) / np.maximum(number, 1), np.nan)
        left, reach = np.concatenate(further), 4 * reach
    return found
