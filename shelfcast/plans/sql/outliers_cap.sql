-- Weekly sales clamped to the mean plus or minus three sample deviations.
WITH s AS (SELECT avg(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS m, stddev_samp(CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END) AS sd FROM dept_weekly)
SELECT store, dept, date,
       CASE WHEN CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END < s.m - 3 * s.sd THEN s.m - 3 * s.sd
            WHEN CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END > s.m + 3 * s.sd THEN s.m + 3 * s.sd
            ELSE CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END END AS weekly_sales
FROM dept_weekly, s
