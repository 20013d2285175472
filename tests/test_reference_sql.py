"""Every job that has reference SQL returns the same rows as DuckDB running that SQL over the same tables."""

import pytest

from shelfcast.plans import daily, drift, history, loading, quality, streams, weekly
from shelfcast.plans.oracle import reference_sql
from tests.support import assert_matches_sql

SQL = reference_sql()

# Small partitions make the whole-table jobs spread over many range buckets, halos and carried fill values.
SMALL = {"rows_per_part": 64}

JOBS = {
    "drift_report": drift.drift_report,
    "features_as_known": history.features_as_known,
    "robust_trend": history.robust_trend,
    "hampel_outliers": history.hampel_outliers,
    "smoothed_level": history.smoothed_level,
    "compact_sales_current": streams.compact_sales_current,
    "join_coverage_report": quality.join_coverage_report,
    "complete_daily_series": daily.complete_daily_series,
    "sales_with_last_stock": daily.sales_with_last_stock,
    "prepare_order_lines": daily.prepare_order_lines,
    "weekly_holdout_feature_rows": weekly.weekly_holdout_feature_rows,
    "weekly_category_sales": daily.weekly_category_sales,
    "scale_holdout_conditions": weekly.scale_holdout_conditions,
    "weekly_sales_overview": weekly.weekly_sales_overview,
    "weekly_feature_table": weekly.weekly_feature_table,
    "prepare_weekly_holdout": weekly.prepare_weekly_holdout,
    "prepare_weekly_sales": weekly.prepare_weekly_sales,
    "scaled_train_test": weekly.scaled_train_test,
    "filter_store_dept": weekly.filter_store_dept,
    "join_features": weekly.join_features,
    "join_stores": weekly.join_stores,
    "fill_markdowns": weekly.fill_markdowns_job,
    "rolling_mean": weekly.rolling_mean,
    "rolling_std": weekly.rolling_std,
    "rolling_min": weekly.rolling_min,
    "rolling_max": weekly.rolling_max,
    "rolling_trend": weekly.rolling_trend,
    "lag_features_table_order": weekly.lag_features_table_order,
    "rolling_features_table_order": weekly.rolling_features_table_order,
    "rolling_trend_table_order": weekly.rolling_trend_table_order,
    "supervised_windows_table_order": weekly.supervised_windows_table_order,
    "chronological_split_per_series": weekly.chronological_split_per_series,
    "weekly_supervised_samples": weekly.weekly_supervised_samples,
    "build_training_samples": daily.build_training_samples,
    "daily_feature_table": daily.daily_feature_table,
    "prepare_daily_sales": daily.prepare_daily_sales,
    "join_sales_inventory": daily.join_sales_inventory,
    "join_current_sales_stock": daily.join_current_sales_stock,
    "join_products": daily.join_products,
    "upsert_product_catalog": daily.upsert_product_catalog,
    "weekend_flag": daily.weekend_flag_job,
    "seasonal_features": daily.seasonal_features,
    "cyclical_encoding": daily.cyclical_encoding,
    "calendar_features": daily.calendar_features,
    "interaction_features": daily.interaction_features,
    "lag_features": daily.lag_features,
    "rolling_features": daily.rolling_features,
    "select_numeric": daily.select_numeric,
    "parse_dates": daily.parse_dates,
    "forward_fill": daily.forward_fill,
    "backward_fill": daily.backward_fill,
    "fill_mean": daily.fill_mean,
    "fill_table_order": daily.fill_table_order,
    "supervised_windows": daily.supervised_windows,
    "chronological_split": daily.chronological_split,
    "outliers_remove": daily.outliers_remove,
    "outliers_cap_iqr": daily.outliers_cap_iqr,
    "outliers_ffill": daily.outliers_ffill,
    "outlier_report": daily.outlier_report,
    "outlier_capped_features": daily.outlier_capped_features,
    "missing_percentages": quality.missing_percentages,
    "missing_alerts": quality.missing_alerts,
    "duplicate_count": quality.duplicate_count,
    "numeric_ranges": quality.numeric_ranges,
    "column_types": quality.column_types,
    "data_quality_report": quality.data_quality_report,
    "profile_all_tables": quality.profile_all_tables,
    "load_sales": loading.load_sales,
    "load_inventory": loading.load_inventory,
    "load_products": loading.load_products,
    "load_weekly_tables": loading.load_weekly_tables,
    "scale_standard": weekly.scale_standard,
    "scale_minmax": weekly.scale_minmax,
    "scale_transform": weekly.scale_transform,
    "scale_inverse": weekly.scale_inverse,
    "scaler_statistics": weekly.scaler_statistics,
    "outliers_iqr": weekly.outliers_iqr,
    "outliers_zscore": weekly.outliers_zscore,
    "outliers_cap": weekly.outliers_cap,
    "ingest_daily_sales_stream": streams.ingest_daily_sales_stream,
    "ingest_stock_stream": streams.ingest_stock_stream,
    "stream_daily_features": streams.stream_daily_features,
    "stream_quality_monitor": streams.stream_quality_monitor,
}

WHOLE_TABLE = {"lag_features_table_order", "rolling_features_table_order", "rolling_trend_table_order",
               "supervised_windows_table_order", "prepare_weekly_sales", "fill_table_order", "chronological_split"}


def test_every_reference_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("folder", ["sf", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    df = JOBS[name](spark, path)
    assert_matches_sql(df, path, SQL[name], context=name)
