"""Property tests: whole-table mode agrees with a plain single-partition window on random tables and layouts."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.operators import series, splitting

rows = st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50)),
                          st.one_of(st.none(), st.floats(-100, 100, allow_nan=False))), min_size=1, max_size=60)


def _table(spark, data):
    keyed = {(a, b): v for a, b, v in data}
    return spark.createDataFrame([(a, b, v) for (a, b), v in keyed.items()], "a INT, b INT, v DOUBLE")


def _order():
    return [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]


def _same(x, y):
    return (x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, part=st.integers(1, 8), buckets=st.integers(1, 12))
def test_whole_table_frames_and_fills_match_single_window(spark, data, part, buckets):
    df = _table(spark, data)
    layout = {"rows_per_part": part, "materialize": False}
    got = series.with_rolling(df, "v", (3,), ("mean", "min"), ("a", "b"), (), **layout)
    got = series.with_lags(got, "v", (2,), ("a", "b"), (), **layout)
    got = series.fill_gaps(got, ["v"], ("a", "b"), (), forward=True, backward=True, **layout)
    w = Window.orderBy(*_order())
    want = df.select(
        "a", "b",
        F.avg("v").over(w.rowsBetween(-2, 0)).alias("m"), F.min("v").over(w.rowsBetween(-2, 0)).alias("n"),
        F.lag("v", 2).over(w).alias("l"),
        F.coalesce("v", F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, 0)),
                   F.first("v", True).over(w.rowsBetween(0, Window.unboundedFollowing))).alias("f"))
    g = {(r["a"], r["b"]): r for r in got.collect()}
    for r in want.collect():
        k = (r["a"], r["b"])
        assert _same(g[k]["v_rolling_mean_3"], r["m"]) and _same(g[k]["v_rolling_min_3"], r["n"])
        assert _same(g[k]["v_lag_2"], r["l"]) and _same(g[k]["v"], r["f"])
    assert len(g) == df.count()


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=rows, part=st.integers(1, 8), test_size=st.sampled_from([0.0, 0.2, 0.5, 0.7, 1.0]))
def test_whole_table_split_is_complete_disjoint_and_ordered(spark, data, part, test_size):
    df = _table(spark, data)
    out = splitting.split_whole_table(df, ("a", "b"), test_size, rows_per_part=part,
                                      materialize=False)
    got = out.collect()
    n = df.count()
    train = sorted(((r["a"] is None, r["a"], r["b"] is None, r["b"]) for r in got if r["split"] == "train"),
                   key=lambda t: (t[0], t[1] or 0, t[2], t[3] or 0))
    test = [r for r in got if r["split"] == "test"]
    assert len(got) == n and len(train) + len(test) == n
    assert len(train) == int(n * (1.0 - test_size) // 1)
    w = Window.orderBy(*_order())
    first = {(r["a"], r["b"]) for r in df.withColumn("rn", F.row_number().over(w)).where(
        F.col("rn") <= len(train)).collect()}
    assert first == {(r["a"], r["b"]) for r in got if r["split"] == "train"}


values = st.lists(st.one_of(st.none(), st.just(float("nan")), st.sampled_from([0.0, 1.0, 1.0, 7.5]),
                            st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=80)
