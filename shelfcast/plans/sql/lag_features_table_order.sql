-- Weekly sales 1, 7, 14 and 30 rows earlier down the whole table ordered by store, dept, date.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly)
SELECT store, dept, date, weekly_sales,
       lag(weekly_sales, 1) OVER s AS weekly_sales_lag_1, lag(weekly_sales, 7) OVER s AS weekly_sales_lag_7,
       lag(weekly_sales, 14) OVER s AS weekly_sales_lag_14, lag(weekly_sales, 30) OVER s AS weekly_sales_lag_30
FROM w WINDOW s AS (ORDER BY store, dept, date)
