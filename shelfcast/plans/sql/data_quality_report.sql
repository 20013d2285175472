-- Quality report of the sales feed: per column type, present values, missing share and alert, numeric
-- ranges, and the count of rows repeating an earlier row.
SELECT 'store_id' AS column_name, 'bigint' AS data_type, count(store_id) AS non_missing, 100.0 * (count(*) - count(store_id)) / count(*) AS missing_pct, 100.0 * (count(*) - count(store_id)) / count(*) > 0.5 AS missing_alert, CAST(min(store_id) AS DOUBLE) AS min_value, CAST(max(store_id) AS DOUBLE) AS max_value, avg(store_id) AS mean_value, stddev_samp(store_id) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_missing, 100.0 * (count(*) - count(product_id)) / count(*) AS missing_pct, 100.0 * (count(*) - count(product_id)) / count(*) > 0.5 AS missing_alert, CAST(min(product_id) AS DOUBLE) AS min_value, CAST(max(product_id) AS DOUBLE) AS max_value, avg(product_id) AS mean_value, stddev_samp(product_id) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'date' AS column_name, 'string' AS data_type, count(date) AS non_missing, 100.0 * (count(*) - count(date)) / count(*) AS missing_pct, 100.0 * (count(*) - count(date)) / count(*) > 0.5 AS missing_alert, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'units_sold' AS column_name, 'bigint' AS data_type, count(units_sold) AS non_missing, 100.0 * (count(*) - count(units_sold)) / count(*) AS missing_pct, 100.0 * (count(*) - count(units_sold)) / count(*) > 0.5 AS missing_alert, CAST(min(units_sold) AS DOUBLE) AS min_value, CAST(max(units_sold) AS DOUBLE) AS max_value, avg(units_sold) AS mean_value, stddev_samp(units_sold) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'revenue' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END)) / count(*) AS missing_pct, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END)) / count(*) > 0.5 AS missing_alert, CAST(min(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'unit_price' AS column_name, 'double' AS data_type, count(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS non_missing, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END)) / count(*) AS missing_pct, 100.0 * (count(*) - count(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END)) / count(*) > 0.5 AS missing_alert, CAST(min(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS DOUBLE) AS min_value, CAST(max(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS DOUBLE) AS max_value, avg(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS mean_value, stddev_samp(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'on_promo' AS column_name, 'boolean' AS data_type, count(on_promo) AS non_missing, 100.0 * (count(*) - count(on_promo)) / count(*) AS missing_pct, 100.0 * (count(*) - count(on_promo)) / count(*) > 0.5 AS missing_alert, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
UNION ALL
SELECT 'loaded_at' AS column_name, 'timestamp_ntz' AS data_type, count(loaded_at) AS non_missing, 100.0 * (count(*) - count(loaded_at)) / count(*) AS missing_pct, 100.0 * (count(*) - count(loaded_at)) / count(*) > 0.5 AS missing_alert, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value, CAST(NULL AS DOUBLE) AS mean_value, CAST(NULL AS DOUBLE) AS std_value, (SELECT count(*) FROM store_product_daily) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) d) AS duplicate_rows FROM store_product_daily
