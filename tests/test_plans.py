"""Physical plan checks: no Python in the hot path, no single-task windows, pruned scans, one shuffle per series."""

import pytest

from shelfcast.plans import daily, weekly


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [weekly.weekly_sales_overview, weekly.rolling_trend, daily.lag_features, daily.rolling_features,
        daily.forward_fill, daily.supervised_windows, daily.join_current_sales_stock, daily.interaction_features]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_single_partition(spark, sf, job):
    text = plan(job(spark, sf))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "SinglePartition" not in text


def test_whole_table_jobs_avoid_single_partition(spark, sf):
    for job in (weekly.lag_features_table_order, weekly.rolling_features_table_order, daily.fill_table_order):
        text = plan(job(spark, sf, rows_per_part=200))
        assert "SinglePartition" not in text


def test_whole_table_fill_sorts_each_part_once(spark, sf):
    text = plan(daily.fill_table_order(spark, sf, rows_per_part=200))
    assert "Exchange rangepartitioning(__part" in text and "Exchange hashpartitioning(__part" not in text
    assert text.count("Sort [__part") == 1


def test_dedup_combines_map_side_and_features_share_one_shuffle(spark, sf):
    text = plan(daily.rolling_features(spark, sf))
    assert text.count("WindowGroupLimit") == 1 and "max_by" not in text
    assert text.count("Exchange") == text.count("Exchange hashpartitioning") == 1
    assert text.count("Window [") == 2  # one numbers the versions of a row, one holds all features


@pytest.mark.parametrize("job", [daily.sales, daily.forward_fill, daily.backward_fill], ids=lambda j: j.__name__)
def test_tasks_that_read_the_feed_do_not_sort_it(spark, sf, job):
    text = plan(job(spark, sf))
    reading = text[text.rindex("Exchange hashpartitioning"):]
    assert "Sort [" not in reading and "Aggregate" not in reading


def test_scan_reads_only_needed_columns(spark, sf):
    text = plan(daily.lag_features(spark, sf))
    assert "ReadSchema: struct<store_id:bigint,product_id:bigint,date:string,units_sold:bigint,loaded_at" in text
