-- Holdout weeks with store conditions filled down the series (training weeks, then holdout weeks), and lags, rolling
-- statistics and trend of the training weeks' filled sales.
WITH rows AS (
    SELECT DISTINCT store, dept, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales, 0 AS ahead FROM dept_weekly
    UNION ALL
    SELECT store, dept, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, NULL AS weekly_sales, 1 AS ahead FROM dept_weekly_holdout
),
f AS (
    SELECT DISTINCT store, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
           CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END AS temperature,
           CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END AS fuel_price,
           CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END AS markdown1,
           CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END AS markdown2,
           CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END AS markdown3,
           CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END AS markdown4,
           CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END AS markdown5,
           CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END AS cpi,
           CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END AS unemployment
    FROM store_weekly_features
),
filled AS (
    SELECT r.store, r.dept, r.date, r.ahead,
           CASE WHEN r.ahead = 0 THEN coalesce(last_value(weekly_sales IGNORE NULLS) OVER b, first_value(weekly_sales IGNORE NULLS) OVER a) END AS sales,
           coalesce(markdown1, 0.0) AS markdown1,
           coalesce(markdown2, 0.0) AS markdown2,
           coalesce(markdown3, 0.0) AS markdown3,
           coalesce(markdown4, 0.0) AS markdown4,
           coalesce(markdown5, 0.0) AS markdown5,
           coalesce(last_value(temperature IGNORE NULLS) OVER b, first_value(temperature IGNORE NULLS) OVER a) AS temperature,
           coalesce(last_value(fuel_price IGNORE NULLS) OVER b, first_value(fuel_price IGNORE NULLS) OVER a) AS fuel_price,
           coalesce(last_value(cpi IGNORE NULLS) OVER b, first_value(cpi IGNORE NULLS) OVER a) AS cpi,
           coalesce(last_value(unemployment IGNORE NULLS) OVER b, first_value(unemployment IGNORE NULLS) OVER a) AS unemployment,
           row_number() OVER (PARTITION BY r.store, r.dept ORDER BY r.ahead, r.date) AS pos
    FROM rows r LEFT JOIN f ON f.store = r.store AND f.date IS NOT DISTINCT FROM r.date
    WINDOW b AS (PARTITION BY r.store, r.dept ORDER BY r.ahead, r.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           a AS (PARTITION BY r.store, r.dept ORDER BY r.ahead, r.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
features AS (
    SELECT *, lag(sales, 1) OVER s AS lag_1, lag(sales, 7) OVER s AS lag_7, lag(sales, 14) OVER s AS lag_14,
           lag(sales, 30) OVER s AS lag_30,
           avg(sales) OVER w7 AS mean_7, stddev_samp(sales) OVER w7 AS std_7,
           avg(sales) OVER w30 AS mean_30, stddev_samp(sales) OVER w30 AS std_30,
           CASE WHEN count(sales) OVER w30 >= 2 THEN regr_slope(sales, pos) OVER w30 END AS trend_30
    FROM filled
    WINDOW s AS (PARTITION BY store, dept ORDER BY pos),
           w7 AS (PARTITION BY store, dept ORDER BY pos ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w30 AS (PARTITION BY store, dept ORDER BY pos ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT t.store, dept, date, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4, markdown5, cpi,
       unemployment, type, size, lag_1, lag_7, lag_14, lag_30, mean_7, std_7, mean_30, std_30, trend_30,
       CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week, CAST(month(date) AS INTEGER) AS month
FROM features t LEFT JOIN store_profiles p ON p.store = t.store
WHERE ahead = 1
