"""Jobs over whole series, against reference SQL or direct solutions. Series in these tests are made up."""

import datetime
import itertools
import os

import numpy as np
import pytest

from shelfcast.operators import seasonality, smoothing
from shelfcast.operators.whole_series import in_step, map_series
from shelfcast.plans import history


def offsets_of(sizes):
    return np.concatenate([[0], np.cumsum(sizes)])


def test_blocks_hold_whole_series_in_order(spark):
    rows = [(a, b, i) for a, b, n in [(1, None, 40), (1, 2, 7), (None, 2, 90), (2, 2, 1), (None, None, 3)] for i in range(n)]
    df = spark.createDataFrame(rows, "a long, b long, i int").repartition(5)

    def sizes(table, offsets):
        own = [table.slice(s, e - s) for s, e in zip(offsets[:-1], offsets[1:])]
        assert all(t["i"].to_pylist() == list(range(t.num_rows)) for t in own)
        return table.take(offsets[:-1]).drop_columns(["i"]).append_column("n", [[t.num_rows for t in own]])

    found = map_series(df, ["a", "b"], ["i"], sizes, "a long, b long, n long", rows=10).collect()
    assert sorted(map(str, found)) == sorted(f"Row(a={a}, b={b}, n={n})" for a, b, n in
                                             [(1, None, 40), (1, 2, 7), (None, 2, 90), (2, 2, 1), (None, None, 3)])
    assert map_series(df.limit(0), ["a", "b"], ["i"], sizes, "a long, b long, n long").collect() == []


def test_steps_go_through_all_series():
    offsets = offsets_of([2, 0, 4, 1])
    assert [sorted(rows.tolist()) for rows in in_step(offsets)] == [[0, 2, 6], [1, 3], [4], [5]]
    assert [sorted(rows.tolist()) for rows in in_step(offsets, backward=True)] == [[1, 5, 6], [0, 4], [3], [2]]


def test_gaps_are_filled_with_least_squares_levels():
    rng = np.random.default_rng(4)
    sizes = [1, 2, 3, 30, 12, 5, 1]
    offsets = offsets_of(sizes)
    values = rng.normal(50, 20, offsets[-1])
    values[rng.random(len(values)) < 0.4] = np.nan
    values[offsets[5]:offsets[6]] = np.nan  # a series without known values
    values[offsets[2]:offsets[3]] = [np.nan, 5.0, np.nan]  # one with a single known value
    filled, errors = smoothing.filled_gaps(values, offsets)
    for start, end in zip(offsets[:-1], offsets[1:]):
        y, n = values[start:end], end - start
        known = ~np.isnan(y)
        if not known.any():
            assert np.isnan(filled[start:end]).all() and np.isnan(errors[start:end]).all()
            continue
        step = np.diff(np.eye(n), axis=0)
        form = np.diag(known.astype(float)) + 10 * step.T @ step
        level = np.linalg.solve(form, np.where(known, y, 0))
        misfit = np.sum((y - level)[known] ** 2) + 10 * np.sum(np.diff(level) ** 2)
        error = np.sqrt(misfit * np.diag(np.linalg.inv(form)) / (known.sum() - 1)) if known.sum() > 1 else np.full(n, np.nan)
        np.testing.assert_allclose(filled[start:end], np.where(known, y, level), rtol=1e-9)
        np.testing.assert_allclose(errors[start:end], np.where(known, 0, error), rtol=1e-6, atol=1e-9)


def check_decomposition(weeks, values, trend, season):
    """Both definitions hold: the trend is a local line through what the season leaves, the season a mean of the rest."""
    scale = 1e-6 * np.abs(values).max()
    place = np.floor(weeks) % 52
    rest = values - trend
    means = np.array([rest[place == p].mean() for p in place])
    assert np.abs(season - (means - rest.mean())).max() < scale
    for i in range(len(weeks)):
        apart = np.abs(weeks - weeks[i])
        weight = np.sqrt(np.clip(1 - (apart / 40) ** 3, 0, None) ** 3)
        design = np.stack([np.ones(len(weeks)), weeks - weeks[i]], axis=1)
        line = np.linalg.lstsq(design * weight[:, None], (values - season) * weight, rcond=None)[0]
        assert abs(trend[i] - line[0]) < scale


def test_decomposition_keeps_both_definitions():
    rng = np.random.default_rng(7)
    weeks = np.arange(-20, 140.0)
    values = 1000 + 3 * weeks + 200 * np.sin(weeks / 52 * 2 * np.pi) + rng.normal(0, 30, len(weeks))
    values[[3, 50, 90]] = np.nan
    far = np.concatenate([np.arange(110.0), [400.0]])  # the last row has no neighbours
    for w, v in ((weeks, values), (far, rng.normal(5, 1, 111))):
        trend, season = seasonality.decompose(w, v, np.array([0, len(w)]))
        known = ~np.isnan(v)
        assert np.isnan(trend[~known]).all()
        check_decomposition(w[known], v[known], trend[known], season[known])
    assert np.isnan(seasonality.decompose(weeks[:103], np.ones(103), np.array([0, 103]))[0]).all()


def test_shifts_have_the_smallest_cost_of_all_cuts():
    rng = np.random.default_rng(11)
    weeks = np.arange(40.0)
    for shape in range(6):
        values = rng.normal(0, 1, 40) + np.where(weeks >= 8 + 4 * shape, 30, 0) + 5 * np.sin(2 * np.pi * weeks / 52)
        starts, used = seasonality.shifts(weeks, values, least=8)
        price = 8 * np.log(40) * (np.median(np.abs(np.diff(used))) / 0.954) ** 2

        def cost(cut):
            total = 0
            for a, b in itertools.pairwise([*cut, 40]):
                design = np.stack([np.ones(b - a), np.sin(2 * np.pi * weeks[a:b] / 52), np.cos(2 * np.pi * weeks[a:b] / 52)], axis=1)
                total += np.sum((used[a:b] - design @ np.linalg.lstsq(design, used[a:b], rcond=None)[0]) ** 2) + price
            return total

        cuts = [(0, *c) for k in range(5) for c in itertools.combinations(range(8, 33), k) if min(np.diff([0, *c, 40])) >= 8]
        assert cost(starts) <= min(map(cost, cuts)) * (1 + 1e-9)
        assert len(starts) == 2 and abs(starts[1] - (8 + 4 * shape)) <= 1
    assert seasonality.shifts(np.arange(104.0), np.full(104, 7.0))[0].tolist() == [0]


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_decomposition_job(spark, request, folder):
    found = history.seasonal_decomposition(spark, request.getfixturevalue(folder)).toPandas()
    counts = found.dropna(subset="weekly_sales").groupby(["store", "dept"]).size()
    for key, own in found.sort_values("date").groupby(["store", "dept"]):
        own = own.dropna(subset="weekly_sales")
        assert own["trend"].notna().all() == (len(own) >= 104) or not len(own)
        if counts.get(key, 0) >= 104:
            weeks = np.array([(d - datetime.date(2022, 1, 7)).days / 7 for d in own["date"]])
            check_decomposition(weeks, *(own[c].to_numpy() for c in ("weekly_sales", "trend", "season")))
            np.testing.assert_allclose(own["trend"] + own["season"] + own["remainder"], own["weekly_sales"], atol=1e-6)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_segments_cover_each_series(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = history.change_points(spark, path).toPandas().sort_values(["store", "dept", "segment"])
    rows = history._weekly_series(spark, path).where("weekly_sales IS NOT NULL").toPandas()
    assert found["row_count"].sum() == len(rows)
    for _, own in found.groupby(["store", "dept"]):
        assert own["segment"].tolist() == list(range(len(own)))
        assert (own["first_date"].to_numpy()[1:] > own["last_date"].to_numpy()[:-1]).all()
        assert len(own) == 1 or own["row_count"].min() >= 26


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_gap_job_returns_each_current_row(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = history.gap_smoothing(spark, path)
    assert found.columns == ["store_id", "product_id", "date", "units_filled", "units_error", "revenue_filled", "revenue_error"]
    current = history.daily.sales(spark, path)
    kept = current.selectExpr("store_id", "product_id", "date", "double(units_sold)", "0D").where("units_sold IS NOT NULL")
    assert kept.exceptAll(found.select("store_id", "product_id", "date", "units_filled", "units_error")).count() == 0
    assert found.count() == current.count()
