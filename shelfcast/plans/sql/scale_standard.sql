-- Weekly sales standardised with the mean and population deviation of the non-missing values.
WITH r AS (SELECT store, dept, date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS v FROM dept_weekly),
s AS (SELECT avg(v) AS m, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi FROM r)
SELECT store, dept, date, CASE WHEN s.lo = s.hi OR s.sd = 0 THEN v - s.m ELSE (v - s.m) / s.sd END AS weekly_sales
FROM r, s
