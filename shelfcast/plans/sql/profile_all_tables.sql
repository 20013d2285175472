-- Column profile of every raw table: type, present values, missing share, numeric ranges and the table's
-- count of rows repeating an earlier row.
SELECT 'dept_weekly' AS table_name, 'store' AS column_name, 'bigint' AS data_type, count(store) AS non_missing, 100.0 * (count(*) - count(store)) / count(*) AS missing_pct, CAST(min(store) AS DOUBLE) AS min_value, CAST(max(store) AS DOUBLE) AS max_value, avg(store) AS mean_value, stddev_samp(store) AS std_value, (SELECT count(*) FROM dept_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly) d) AS duplicate_rows FROM dept_weekly
UNION ALL
SELECT 'dept_weekly' AS table_name, 'dept' AS column_name, 'bigint' AS data_type, count(dept) AS non_missing, 100.0 * (count(*) - count(dept)) / count(*) AS missing_pct, CAST(min(dept) AS DOUBLE) AS min_value, CAST(max(dept) AS DOUBLE) AS max_value, avg(dept) AS mean_value, stddev_samp(dept) AS std_value, (SELECT count(*) FROM dept_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly) d) AS duplicate_rows FROM dept_weekly
UNION ALL
SELECT 'dept_weekly' AS table_name, 'date' AS column_name, 'string' AS data_type, count(date) AS non_missing, 100.0 * (count(*) - count(date)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM dept_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly) d) AS duplicate_rows FROM dept_weekly
UNION ALL
SELECT 'dept_weekly' AS table_name, 'weekly_sales' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS std_value, (SELECT count(*) FROM dept_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly) d) AS duplicate_rows FROM dept_weekly
UNION ALL
SELECT 'dept_weekly' AS table_name, 'is_holiday' AS column_name, 'boolean' AS data_type, count(is_holiday) AS non_missing, 100.0 * (count(*) - count(is_holiday)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM dept_weekly) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly) d) AS duplicate_rows FROM dept_weekly
UNION ALL
SELECT 'dept_weekly_holdout' AS table_name, 'store' AS column_name, 'bigint' AS data_type, count(store) AS non_missing, 100.0 * (count(*) - count(store)) / count(*) AS missing_pct, CAST(min(store) AS DOUBLE) AS min_value, CAST(max(store) AS DOUBLE) AS max_value, avg(store) AS mean_value, stddev_samp(store) AS std_value, (SELECT count(*) FROM dept_weekly_holdout) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly_holdout) d) AS duplicate_rows FROM dept_weekly_holdout
UNION ALL
SELECT 'dept_weekly_holdout' AS table_name, 'dept' AS column_name, 'bigint' AS data_type, count(dept) AS non_missing, 100.0 * (count(*) - count(dept)) / count(*) AS missing_pct, CAST(min(dept) AS DOUBLE) AS min_value, CAST(max(dept) AS DOUBLE) AS max_value, avg(dept) AS mean_value, stddev_samp(dept) AS std_value, (SELECT count(*) FROM dept_weekly_holdout) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly_holdout) d) AS duplicate_rows FROM dept_weekly_holdout
UNION ALL
SELECT 'dept_weekly_holdout' AS table_name, 'date' AS column_name, 'string' AS data_type, count(date) AS non_missing, 100.0 * (count(*) - count(date)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM dept_weekly_holdout) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly_holdout) d) AS duplicate_rows FROM dept_weekly_holdout
UNION ALL
SELECT 'dept_weekly_holdout' AS table_name, 'is_holiday' AS column_name, 'boolean' AS data_type, count(is_holiday) AS non_missing, 100.0 * (count(*) - count(is_holiday)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM dept_weekly_holdout) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dept_weekly_holdout) d) AS duplicate_rows FROM dept_weekly_holdout
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'store' AS column_name, 'bigint' AS data_type, count(store) AS non_missing, 100.0 * (count(*) - count(store)) / count(*) AS missing_pct, CAST(min(store) AS DOUBLE) AS min_value, CAST(max(store) AS DOUBLE) AS max_value, avg(store) AS mean_value, stddev_samp(store) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'date' AS column_name, 'string' AS data_type, count(date) AS non_missing, 100.0 * (count(*) - count(date)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'temperature' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'fuel_price' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'markdown1' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'markdown2' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'markdown3' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'markdown4' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'markdown5' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'cpi' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'unemployment' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_weekly_features' AS table_name, 'is_holiday' AS column_name, 'boolean' AS data_type, count(is_holiday) AS non_missing, 100.0 * (count(*) - count(is_holiday)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_weekly_features) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_weekly_features) d) AS duplicate_rows FROM store_weekly_features
UNION ALL
SELECT 'store_profiles' AS table_name, 'store' AS column_name, 'bigint' AS data_type, count(store) AS non_missing, 100.0 * (count(*) - count(store)) / count(*) AS missing_pct, CAST(min(store) AS DOUBLE) AS min_value, CAST(max(store) AS DOUBLE) AS max_value, avg(store) AS mean_value, stddev_samp(store) AS std_value, (SELECT count(*) FROM store_profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_profiles) d) AS duplicate_rows FROM store_profiles
UNION ALL
SELECT 'store_profiles' AS table_name, 'type' AS column_name, 'string' AS data_type, count(type) AS non_missing, 100.0 * (count(*) - count(type)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_profiles) d) AS duplicate_rows FROM store_profiles
UNION ALL
SELECT 'store_profiles' AS table_name, 'size' AS column_name, 'bigint' AS data_type, count(size) AS non_missing, 100.0 * (count(*) - count(size)) / count(*) AS missing_pct, CAST(min(size) AS DOUBLE) AS min_value, CAST(max(size) AS DOUBLE) AS max_value, avg(size) AS mean_value, stddev_samp(size) AS std_value, (SELECT count(*) FROM store_profiles) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_profiles) d) AS duplicate_rows FROM store_profiles
UNION ALL
SELECT 'store_product_daily' AS table_name, 'store_id' AS column_name, 'bigint' AS data_type, count(store_id) AS non_missing, 100.0 * (count(*) - count(store_id)) / count(*) AS missing_pct, CAST(min(store_id) AS DOUBLE) AS min_value, CAST(max(store_id) AS DOUBLE) AS max_value, avg(store_id) AS mean_value, stddev_samp(store_id) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_missing, 100.0 * (count(*) - count(product_id)) / count(*) AS missing_pct, CAST(min(product_id) AS DOUBLE) AS min_value, CAST(max(product_id) AS DOUBLE) AS max_value, avg(product_id) AS mean_value, stddev_samp(product_id) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'date' AS column_name, 'string' AS data_type, count(date) AS non_missing, 100.0 * (count(*) - count(date)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'units_sold' AS column_name, 'bigint' AS data_type, count(units_sold) AS non_missing, 100.0 * (count(*) - count(units_sold)) / count(*) AS missing_pct, CAST(min(units_sold) AS DOUBLE) AS min_value, CAST(max(units_sold) AS DOUBLE) AS max_value, avg(units_sold) AS mean_value, stddev_samp(units_sold) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'revenue' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'unit_price' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'on_promo' AS column_name, 'boolean' AS data_type, count(on_promo) AS non_missing, 100.0 * (count(*) - count(on_promo)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'store_product_daily' AS table_name, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(loaded_at) AS non_missing, 100.0 * (count(*) - count(loaded_at)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'stock_levels' AS table_name, 'store_id' AS column_name, 'bigint' AS data_type, count(store_id) AS non_missing, 100.0 * (count(*) - count(store_id)) / count(*) AS missing_pct, CAST(min(store_id) AS DOUBLE) AS min_value, CAST(max(store_id) AS DOUBLE) AS max_value, avg(store_id) AS mean_value, stddev_samp(store_id) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_missing, 100.0 * (count(*) - count(product_id)) / count(*) AS missing_pct, CAST(min(product_id) AS DOUBLE) AS min_value, CAST(max(product_id) AS DOUBLE) AS max_value, avg(product_id) AS mean_value, stddev_samp(product_id) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'date' AS column_name, 'string' AS data_type, count(date) AS non_missing, 100.0 * (count(*) - count(date)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'on_hand' AS column_name, 'bigint' AS data_type, count(on_hand) AS non_missing, 100.0 * (count(*) - count(on_hand)) / count(*) AS missing_pct, CAST(min(on_hand) AS DOUBLE) AS min_value, CAST(max(on_hand) AS DOUBLE) AS max_value, avg(on_hand) AS mean_value, stddev_samp(on_hand) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'on_order' AS column_name, 'bigint' AS data_type, count(on_order) AS non_missing, 100.0 * (count(*) - count(on_order)) / count(*) AS missing_pct, CAST(min(on_order) AS DOUBLE) AS min_value, CAST(max(on_order) AS DOUBLE) AS max_value, avg(on_order) AS mean_value, stddev_samp(on_order) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'unit_cost' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'stock_levels' AS table_name, 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(loaded_at) AS non_missing, 100.0 * (count(*) - count(loaded_at)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM stock_levels) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_levels) d) AS duplicate_rows FROM stock_levels
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_missing, 100.0 * (count(*) - count(product_id)) / count(*) AS missing_pct, CAST(min(product_id) AS DOUBLE) AS min_value, CAST(max(product_id) AS DOUBLE) AS max_value, avg(product_id) AS mean_value, stddev_samp(product_id) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'product_name' AS column_name, 'string' AS data_type, count(product_name) AS non_missing, 100.0 * (count(*) - count(product_name)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'category' AS column_name, 'string' AS data_type, count(category) AS non_missing, 100.0 * (count(*) - count(category)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'subcategory' AS column_name, 'string' AS data_type, count(subcategory) AS non_missing, 100.0 * (count(*) - count(subcategory)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'brand' AS column_name, 'string' AS data_type, count(brand) AS non_missing, 100.0 * (count(*) - count(brand)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'pack_size' AS column_name, 'int' AS data_type, count(pack_size) AS non_missing, 100.0 * (count(*) - count(pack_size)) / count(*) AS missing_pct, CAST(min(pack_size) AS DOUBLE) AS min_value, CAST(max(pack_size) AS DOUBLE) AS max_value, avg(pack_size) AS mean_value, stddev_samp(pack_size) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'base_price' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END)) / count(*) AS missing_pct, CAST(min(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
UNION ALL
SELECT 'product_catalog' AS table_name, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(updated_at) AS non_missing, 100.0 * (count(*) - count(updated_at)) / count(*) AS missing_pct, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM product_catalog) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog) d) AS duplicate_rows FROM product_catalog
