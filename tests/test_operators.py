"""Operator tests on small hand-built tables with known answers, in per-series and whole-table modes."""

import datetime as dt
import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns, is_iso_date_text, parse_iso_date, weekend_flag
from shelfcast.operators import quality, series, splitting
from shelfcast.operators.copies import collapse_copies, expand_copies
from shelfcast.operators.current import latest_per_key, merge_latest
from shelfcast.operators.features import interaction_features
from shelfcast.operators.fill import fill_markdowns, fill_mean
from shelfcast.operators.joins import enrich, enrich_rare_nulls
from shelfcast.operators.scaling import fit_scaler

Y = [10.0, 12.0, None, 11.0, 13.0, 100.0, 12.0, 14.0]
TINY = {"rows_per_part": 2}


def golden(spark):
    return spark.createDataFrame([(i + 1, "g", y) for i, y in enumerate(Y)], "i INT, g STRING, y DOUBLE")


def col(df, name, order="i"):
    return [r[name] for r in df.orderBy(order).collect()]


def close(got, want, tol=1e-4):
    assert len(got) == len(want), (got, want)
    for a, b in zip(got, want):
        if b is None:
            assert a is None, (got, want)
        else:
            assert a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol), (got, want)


MODES = [("g",), ()]


@pytest.mark.parametrize("part", MODES)
def test_lag_and_rolling_golden(spark, part):
    df = series.with_lags(golden(spark), "y", (1,), ("i",), part, **({} if part else TINY))
    close(col(df, "y_lag_1"), [None, 10, 12, None, 11, 13, 100, 12])
    df = series.with_rolling(golden(spark), "y", (3,), series.ROLLING_STATS, ("i",), part, **({} if part else TINY))
    close(col(df, "y_rolling_mean_3"), [10, 11, 11, 11.5, 12, 41.3333, 41.6667, 42])
    close(col(df, "y_rolling_std_3"), [None, 1.4142, 1.4142, 0.7071, 1.4142, 50.8167, 50.5206, 50.2394])
    close(col(df, "y_rolling_min_3"), [10, 10, 10, 11, 11, 11, 12, 12])
    close(col(df, "y_rolling_max_3"), [10, 12, 12, 12, 13, 100, 100, 100])


@pytest.mark.parametrize("part", MODES)
def test_trend_golden(spark, part):
    df = series.with_trend(golden(spark), "y", 3, ("i",), part, **({} if part else TINY))
    close(col(df, "y_trend"), [None, 2, None, None, None, 44.5, -0.5, -43])


@pytest.mark.parametrize("part", MODES)
def test_fills_golden(spark, part):
    extra = {} if part else TINY
    fwd = series.fill_gaps(golden(spark), ["y"], ("i",), part, forward=True, backward=False, **extra)
    close(col(fwd, "y"), [10, 12, 12, 11, 13, 100, 12, 14])
    back = series.fill_gaps(golden(spark), ["y"], ("i",), part, forward=False, backward=True, **extra)
    close(col(back, "y"), [10, 12, 11, 11, 13, 100, 12, 14])
    again = series.fill_gaps(fwd, ["y"], ("i",), part, forward=True, backward=False, **extra)
    assert col(again, "y") == col(fwd, "y")


def test_mean_fill_golden(spark):
    close(col(fill_mean(golden(spark), ["y"]), "y"), [10, 12, 24.5714, 11, 13, 100, 12, 14])


def test_scalers_golden(spark):
    df = golden(spark)
    close(col(fit_scaler(df, "standard", ["y"]).transform(df), "y"),
          [-0.4728, -0.4079, None, -0.4404, -0.3755, 2.4476, -0.4079, -0.343])
    close(col(fit_scaler(df, "minmax", ["y"]).transform(df), "y"),
          [0, 0.0222, None, 0.0111, 0.0333, 1, 0.0222, 0.0444])


def test_scaler_inverse_restores_and_does_not_clip(spark):
    df = golden(spark)
    for method in ("standard", "minmax"):
        s = fit_scaler(df, method, ["y"])
        close(col(s.inverse_transform(s.transform(df)), "y"), Y, tol=1e-9)
    fit = spark.createDataFrame([(0.0,), (10.0,)], "y DOUBLE")
    other = spark.createDataFrame([(20.0,)], "y DOUBLE")
    assert fit_scaler(fit, "minmax").transform(other).first()["y"] == 2.0


@pytest.mark.parametrize("part", MODES)
def test_supervised_samples_golden(spark, part):
    df = series.supervised_samples(golden(spark), ["y"], 3, 2, ("i",), part, **({} if part else TINY))
    rows = df.orderBy("sample_index").collect()
    assert len(rows) == 4
    assert list(rows[0]["x"]) == [10.0, 12.0, None] and list(rows[0]["y"]) == [11.0, 13.0]
    assert [r["sample_index"] for r in rows] == [0, 1, 2, 3]


def test_short_series_gives_no_samples(spark):
    df = spark.createDataFrame([(i, 1, float(i)) for i in range(36)], "i INT, s INT, y DOUBLE")
    assert series.supervised_samples(df, ["y"], 30, 7, ("i",), ("s",)).count() == 0


def test_split_rounding_and_golden(spark):
    ninety = spark.createDataFrame([(i, 1) for i in range(90)], "i INT, s INT")
    got = splitting.split_per_series(ninety, ("s",), ("i",), 0.3).groupBy("split").count().collect()
    assert dict((r["split"], r["count"]) for r in got) == {"train": 62, "test": 28}
    whole = splitting.split_whole_table(ninety, ("i",), 0.3, **TINY)
    assert dict((r["split"], r["count"]) for r in whole.groupBy("split").count().collect()) == \
        {"train": 62, "test": 28}
    assert whole.where("split = 'train'").agg(F.max("i")).first()[0] == 61
    g = splitting.split_per_series(golden(spark), ("g",), ("i",), 0.2)
    assert col(g, "split") == ["train"] * 6 + ["test"] * 2
    with pytest.raises(ValueError):
        splitting.split_per_series(golden(spark), ("g",), ("i",), 1.5)


def test_fill_across_series_only_in_whole_table_mode(spark):
    df = spark.createDataFrame([(1, 5.0), (2, None)], "store INT, y DOUBLE")
    whole = series.fill_gaps(df, ["y"], ("store",), (), forward=True, backward=True)
    assert col(whole, "y", "store") == [5.0, 5.0]
    per = series.fill_gaps(df, ["y"], ("store",), ("store",), forward=True, backward=True)
    assert col(per, "y", "store") == [5.0, None]


def test_whole_table_mode_equals_single_window_with_null_keys_and_skew(spark):
    rows = [(1 if i % 3 else 2, None if i % 17 == 0 else i, float(i % 7) if i % 5 else None) for i in range(400)]
    df = spark.createDataFrame(rows, "a INT, b INT, y DOUBLE").dropDuplicates(["a", "b"])
    order = ("a", "b")
    got = series.with_rolling(df, "y", (4,), ("mean", "max"), order, (), rows_per_part=16)
    w = Window.orderBy(F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()).rowsBetween(-3, 0)
    want = df.select("a", "b", F.avg("y").over(w).alias("m"), F.max("y").over(w).alias("x"))
    g = {(r["a"], r["b"]): (r["y_rolling_mean_4"], r["y_rolling_max_4"]) for r in got.collect()}
    e = {(r["a"], r["b"]): (r["m"], r["x"]) for r in want.collect()}
    assert g.keys() == e.keys()
    for k in e:
        close(list(g[k]), list(e[k]), tol=1e-9)


def test_whole_table_fill_keeps_types_and_carries_over_partitions(spark):
    rows = [(i, "t" if i == 3 else None, i * 1.0 if i in (5, 40) else None) for i in range(60)]
    df = spark.createDataFrame(rows, "i INT, s STRING, y DOUBLE")
    out = series.fill_gaps(df, ["s", "y"], ("i",), (), forward=True, backward=True, rows_per_part=4)
    assert out.schema == df.schema
    got = {r["i"]: (r["s"], r["y"]) for r in out.collect()}
    assert all(got[i][0] == "t" for i in range(60))
    assert [got[i][1] for i in (0, 4, 5, 39, 40, 59)] == [5.0, 5.0, 5.0, 5.0, 40.0, 40.0]


def test_latest_rows_are_sent_without_a_version_for_each_column(spark):
    rows = [(1, 5, 0, "a", 1.0), (1, 5, 1, None, 2.0), (1, 4, 2, "c", 3.0), (None, 1, 0, "d", None), (2, None, 0, "e", 4.0)]
    found = latest_per_key(spark.createDataFrame(rows, "k int, v int, batch int, x string, y double"), ["k"], ("v", "batch"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in found.collect()} == {(1, 5, 1, None, 2.0), (None, 1, 0, "d", None), (2, None, None, None, None)}
    assert plan.count("WindowGroupLimit") == 2 and "max_by" not in plan  # the first limit stands before the shuffle


def test_latest_per_key_and_merge(spark):
    df = spark.createDataFrame([
        (1, None, "2024-01-01", 1, 10), (1, None, "2024-01-01", 2, 20), (1, None, "2024-01-01", 2, 20),
        (1, 7, "2024-01-01", 1, 30), (2, 7, "2024-01-02", 5, 40)],
        "s INT, p INT, d STRING, v INT, x INT")
    out = latest_per_key(df, ["s", "p", "d"], "v")
    def rows(frame):
        return sorted(((r["s"], -1 if r["p"] is None else r["p"], r["d"], r["v"], r["x"]) for r in frame.collect()))

    assert [(s, p, x) for s, p, _, _, x in rows(out)] == [(1, -1, 20), (1, 7, 30), (2, 7, 40)]
    late = df.where("v = 2 OR x = 40")
    early = df.where("NOT (v = 2 OR x = 40)")
    merged_once = merge_latest(merge_latest(None, late, ["s", "p", "d"], "v"), early, ["s", "p", "d"], "v")
    merged_twice = merge_latest(merged_once, early, ["s", "p", "d"], "v")
    assert rows(merged_once) == rows(out) == rows(merged_twice)


def test_null_keys_match_and_names_collide(spark):
    left = spark.createDataFrame([(None, 1.0, "a"), (2, 2.0, "b")], "k INT, c DOUBLE, t STRING")
    right = spark.createDataFrame([(None, 9.0), (2, 8.0), (2, 7.0)], "k INT, c DOUBLE")
    out = enrich(left, right, ["k"], right_suffix="_features")
    assert out.columns == ["k", "c", "t", "c_features"]
    assert sorted((r["k"] or 0, r["c_features"]) for r in out.collect()) == [(0, 9.0), (2, 7.0), (2, 8.0)]
    xy = enrich(left, right, ["k"], how="inner", right_suffix="_y", left_suffix="_x")
    assert xy.columns == ["k", "c_x", "t", "c_y"]


def test_integer_mean_fill_keeps_fraction(spark):
    df = spark.createDataFrame([(2,), (3,), (None,)], "v BIGINT")
    assert col(fill_mean(df), "v", "v") == [2.0, 2.5, 3.0]


def test_markdowns_zero_filled_only(spark):
    df = spark.createDataFrame([(None, float("nan"), -1.0, None)], "markdown1 DOUBLE, markdown2 DOUBLE, "
                                                                  "markdown5 DOUBLE, temperature DOUBLE")
    r = fill_markdowns(df).first()
    assert (r["markdown1"], r["markdown2"], r["markdown5"], r["temperature"]) == (0.0, 0.0, -1.0, None)


def test_calendar_edges(spark):
    df = spark.createDataFrame([("2021-01-03",), ("2024-12-30",), ("2022-01-01",), (None,)], "t STRING")
    df = df.select(parse_iso_date("t").alias("d"))
    out = df.select("d", *[c.alias(n) for n, c in calendar_columns("d").items()], weekend_flag("d").alias("w"))
    got = {r["d"]: r for r in out.collect()}
    a = got[dt.date(2021, 1, 3)]
    assert (a["year"], a["week"], a["day_of_week"], a["w"]) == (2021, 53, 6, 1)
    b = got[dt.date(2024, 12, 30)]
    assert (b["year"], b["week"], b["day_of_week"], b["w"]) == (2024, 1, 0, 0)
    assert got[dt.date(2022, 1, 1)]["week"] == 52
    n = got[None]
    assert (n["year"], n["week"], n["w"]) == (None, None, 0)


def test_strict_iso_dates(spark):
    texts = ["2023-02-28", "2023-02-31", " 2023-02-28", "2023/02/28", "28.02.2023", "2023-02-28 10:00", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [(r["t"], r["ok"], r["d"]) for r in df.select("t", is_iso_date_text("t").alias("ok"),
                                                        parse_iso_date("t").alias("d")).collect()]
    assert got[0] == ("2023-02-28", True, dt.date(2023, 2, 28))
    assert all(ok is False and d is None for _, ok, d in got[1:7])
    assert got[7] == (None, None, None)


def test_duplicates_and_missing_threshold(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 2)], "a INT, b INT")
    assert quality.duplicate_rows(df) == 1
    hundred = spark.createDataFrame([(None if i == 0 else i,) for i in range(100)], "v INT")
    alerts = quality.missing_alerts(hundred, 0.5).collect()
    assert [(r["column_name"], r["missing_pct"]) for r in alerts] == [("v", 1.0)]
    assert quality.missing_percentages(golden(spark)).collect()[0]["missing_pct"] == 12.5


def test_interactions_chain_and_skip(spark):
    df = spark.createDataFrame([(2, 1.5, True), (3, float("nan"), False), (None, 2.0, None)],
                               "u BIGINT, p DOUBLE, promo BOOLEAN")
    out = interaction_features(df, [("u", "p"), ("promo", "u"), ("u_x_p", "promo"), ("u", "missing")])
    assert out.columns == ["u", "p", "promo", "u_x_p", "promo_x_u", "u_x_p_x_promo"]
    rows = out.collect()
    assert (rows[0]["u_x_p"], rows[0]["promo_x_u"], rows[0]["u_x_p_x_promo"]) == (3.0, 2, 3.0)
    assert rows[1]["u_x_p"] is None and rows[1]["promo_x_u"] == 0
    assert rows[2]["u_x_p"] is None and rows[2]["promo_x_u"] is None


def test_copies_collapse_and_expand_round_trip(spark):
    rows = [(1, None)] * 7 + [(2, 3.0)] * 2 + [(None, None)]
    df = spark.createDataFrame(rows, "a INT, b DOUBLE")
    counted = collapse_copies(df)
    assert counted.count() == 3
    for chunk in (1, 3, 100):
        back = expand_copies(counted, chunk_rows=chunk)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_rare_null_join_equals_null_safe_join(spark):
    left = spark.createDataFrame([(1, None, 1.0), (1, 5, 2.0), (2, 5, 3.0), (3, None, 4.0)], "s INT, p INT, v DOUBLE")
    right = spark.createDataFrame([(1, None, "a"), (1, 5, "b"), (1, 5, "c"), (3, 9, "d")], "s INT, p INT, w STRING")
    for how in ("inner", "left"):
        want = enrich(left, right, ["s", "p"], how=how)
        got = enrich_rare_nulls(left, right, ["s", "p"], ["p"], how=how)
        assert got.columns == want.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_lags_and_samples_keep_infinities(spark):
    values = [1.0, float("inf"), float("nan"), float("-inf"), 5.0]
    df = spark.createDataFrame([(1, i, v, 0.5) for i, v in enumerate(values)], "s int, i int, v double, w double")
    lagged = series.with_lags(df, "v", (1,), ("i",), ("s",)).orderBy("i").collect()
    assert [r["v_lag_1"] for r in lagged] == [None, 1.0, float("inf"), None, float("-inf")]
    one = series.supervised_samples(df, ["v"], 4, 1, ("i",), ("s",)).first()
    assert one["x"] == [1.0, float("inf"), None, float("-inf")] and one["y"] == [5.0]
    two = series.supervised_samples(df, ["v", "w"], 4, 1, ("i",), ("s",)).first()
    assert two["x"][1] == [float("inf"), 0.5] and two["x"][2] == [None, 0.5]
