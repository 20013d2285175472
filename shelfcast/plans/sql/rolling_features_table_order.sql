-- Trailing 7, 14 and 30-row statistics of weekly sales down the whole table ordered by store, dept, date.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly)
SELECT store, dept, date, weekly_sales,
       avg(weekly_sales) OVER f7 AS mean_7, stddev_samp(weekly_sales) OVER f7 AS std_7,
       min(weekly_sales) OVER f7 AS min_7, max(weekly_sales) OVER f7 AS max_7,
       avg(weekly_sales) OVER f14 AS mean_14, stddev_samp(weekly_sales) OVER f14 AS std_14,
       min(weekly_sales) OVER f14 AS min_14, max(weekly_sales) OVER f14 AS max_14,
       avg(weekly_sales) OVER f30 AS mean_30, stddev_samp(weekly_sales) OVER f30 AS std_30,
       min(weekly_sales) OVER f30 AS min_30, max(weekly_sales) OVER f30 AS max_30
FROM w WINDOW f7 AS (ORDER BY store, dept, date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
              f14 AS (ORDER BY store, dept, date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
              f30 AS (ORDER BY store, dept, date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
