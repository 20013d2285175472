-- Trailing 7, 14 and 30-row maximums of weekly sales per (store, dept).
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly)
SELECT store, dept, date, weekly_sales,
       max(weekly_sales) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS weekly_sales_rolling_max_7,
       max(weekly_sales) OVER (s ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS weekly_sales_rolling_max_14,
       max(weekly_sales) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS weekly_sales_rolling_max_30
FROM w WINDOW s AS (PARTITION BY store, dept ORDER BY date)
