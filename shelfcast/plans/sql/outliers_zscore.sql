-- Weekly rows flagged when sales lie more than three sample deviations from the mean.
WITH s AS (SELECT avg(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS m, stddev_samp(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS sd FROM dept_weekly)
SELECT store, dept, date, weekly_sales,
       coalesce(s.sd > 0 AND abs(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END - s.m) / s.sd > 3, false) AS is_outlier
FROM dept_weekly, s
