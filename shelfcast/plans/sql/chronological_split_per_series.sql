-- Each (store, dept) series split at floor(0.8 * n) rows: earlier rows train, the rest test.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly),
r AS (SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY date) - 1 AS rn,
             count(*) OVER (PARTITION BY store, dept) AS n FROM w)
SELECT store, dept, date, weekly_sales,
       CASE WHEN rn < floor(n * (1 - 0.2::DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM r
