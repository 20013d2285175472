-- Per-series weekly features: deduplicated sales joined to the store-week and store attributes, markdowns
-- zero-filled, gaps filled within each (store, dept) series, then lags, rolling mean and deviation, a 30-row
-- trend of the filled sales and calendar columns.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly),
f AS (
    SELECT DISTINCT store, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END AS fuel_price,
           CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END AS markdown1, CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END AS markdown2, CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END AS markdown3,
           CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END AS markdown4, CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END AS markdown5, CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END AS cpi, CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END AS unemployment
    FROM store_weekly_features
),
j AS (
    SELECT w.store, w.dept, w.date, w.weekly_sales, f.temperature, f.fuel_price,
           coalesce(f.markdown1, 0.0) AS markdown1, coalesce(f.markdown2, 0.0) AS markdown2,
           coalesce(f.markdown3, 0.0) AS markdown3, coalesce(f.markdown4, 0.0) AS markdown4,
           coalesce(f.markdown5, 0.0) AS markdown5, f.cpi, f.unemployment, p.type, p.size
    FROM w
    LEFT JOIN f ON f.store IS NOT DISTINCT FROM w.store AND f.date IS NOT DISTINCT FROM w.date
    LEFT JOIN store_profiles p ON p.store IS NOT DISTINCT FROM w.store
),
filled AS (
    SELECT store, dept, date,
           coalesce(weekly_sales, last_value(weekly_sales IGNORE NULLS) OVER b, first_value(weekly_sales IGNORE NULLS) OVER a) AS weekly_sales,
           coalesce(temperature, last_value(temperature IGNORE NULLS) OVER b, first_value(temperature IGNORE NULLS) OVER a) AS temperature,
           coalesce(fuel_price, last_value(fuel_price IGNORE NULLS) OVER b, first_value(fuel_price IGNORE NULLS) OVER a) AS fuel_price,
           markdown1, markdown2, markdown3, markdown4, markdown5,
           coalesce(cpi, last_value(cpi IGNORE NULLS) OVER b, first_value(cpi IGNORE NULLS) OVER a) AS cpi,
           coalesce(unemployment, last_value(unemployment IGNORE NULLS) OVER b, first_value(unemployment IGNORE NULLS) OVER a) AS unemployment,
           coalesce(type, last_value(type IGNORE NULLS) OVER b, first_value(type IGNORE NULLS) OVER a) AS type,
           coalesce(size, last_value(size IGNORE NULLS) OVER b, first_value(size IGNORE NULLS) OVER a) AS size,
           row_number() OVER (PARTITION BY store, dept ORDER BY date) AS pos
    FROM j
    WINDOW b AS (PARTITION BY store, dept ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           a AS (PARTITION BY store, dept ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT store, dept, date, weekly_sales, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4,
       markdown5, cpi, unemployment, type, size,
       lag(weekly_sales, 1) OVER s AS lag_1, lag(weekly_sales, 7) OVER s AS lag_7,
       lag(weekly_sales, 14) OVER s AS lag_14, lag(weekly_sales, 30) OVER s AS lag_30,
       avg(weekly_sales) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
       stddev_samp(weekly_sales) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS std_7,
       avg(weekly_sales) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30,
       stddev_samp(weekly_sales) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS std_30,
       CASE WHEN count(*) OVER t >= 2 AND count(weekly_sales) OVER t = count(*) OVER t
            THEN regr_slope(weekly_sales, pos) OVER t END AS trend_30,
       CAST(year(date) AS INTEGER) AS year, CAST(week(date) AS INTEGER) AS week, CAST(month(date) AS INTEGER) AS month
FROM filled
WINDOW s AS (PARTITION BY store, dept ORDER BY date),
       t AS (PARTITION BY store, dept ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
