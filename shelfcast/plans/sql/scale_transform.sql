-- Standard scaling fitted on weeks before 2024 and applied to the weeks from 2024 on.
WITH r AS (SELECT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS v FROM dept_weekly),
s AS (SELECT avg(v) AS m, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi FROM r WHERE date < DATE '2024-01-01')
SELECT store, dept, date, CASE WHEN s.lo = s.hi OR s.sd = 0 THEN v - s.m ELSE (v - s.m) / s.sd END AS weekly_sales
FROM r, s WHERE date >= DATE '2024-01-01'
