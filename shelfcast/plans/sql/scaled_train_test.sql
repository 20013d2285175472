-- Series split at floor(0.8 * n) rows; mean and population std of weekly sales fitted on all train rows and
-- applied to both sides.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly),
r AS (SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY date) - 1 AS rn,
             count(*) OVER (PARTITION BY store, dept) AS n FROM w),
l AS (SELECT store, dept, date, weekly_sales,
             CASE WHEN rn < floor(n * 0.8::DOUBLE) THEN 'train' ELSE 'test' END AS split FROM r),
fit AS (SELECT avg(weekly_sales) AS m, stddev_pop(weekly_sales) AS s FROM l WHERE split = 'train')
SELECT store, dept, date, split, weekly_sales,
       CASE WHEN fit.s = 0 THEN weekly_sales - fit.m ELSE (weekly_sales - fit.m) / fit.s END AS scaled
FROM l, fit
