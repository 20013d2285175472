-- Least-squares slope of weekly sales against row position over the trailing 30 rows per (store, dept).
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly),
p AS (SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY date) AS pos FROM w)
SELECT store, dept, date, weekly_sales,
       CASE WHEN count(*) OVER f >= 2 AND count(weekly_sales) OVER f = count(*) OVER f
            THEN regr_slope(weekly_sales, pos) OVER f END AS weekly_sales_trend
FROM p WINDOW f AS (PARTITION BY store, dept ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
