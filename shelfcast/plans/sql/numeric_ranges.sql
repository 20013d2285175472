-- Minimum, maximum, mean and sample deviation of each numeric weekly sales column.
SELECT 'store' AS column_name, CAST(min(store) AS DOUBLE) AS min_value, CAST(max(store) AS DOUBLE) AS max_value,
       avg(store) AS mean_value, stddev_samp(store) AS std_value FROM dept_weekly
UNION ALL
SELECT 'dept', min(dept), max(dept), avg(dept), stddev_samp(dept) FROM dept_weekly
UNION ALL
SELECT 'weekly_sales', min(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END), max(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END), avg(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END), stddev_samp(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END)
FROM dept_weekly
