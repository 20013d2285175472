-- Weekly rows flagged when sales lie strictly outside 1.5 IQR of the exact quartiles.
WITH q AS (SELECT quantile_cont(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END, 0.25) AS q1, quantile_cont(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END, 0.75) AS q3 FROM dept_weekly)
SELECT store, dept, date, weekly_sales,
       coalesce(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END < q1 - 1.5 * (q3 - q1) OR CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM dept_weekly, q
