-- Weekly sales with store conditions and attributes, markdowns zero-filled, every other gap filled down the
-- whole table ordered by store, dept, date (nearest earlier value, else nearest later), plus calendar columns.
WITH j AS (
    SELECT w.store, w.dept, CAST(CASE WHEN regexp_full_match(w.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(w.date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(w.weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE w.weekly_sales END AS weekly_sales, w.is_holiday,
           CASE WHEN isnan(CAST(CAST(f.temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.temperature END AS temperature, CASE WHEN isnan(CAST(CAST(f.fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.fuel_price END AS fuel_price,
           coalesce(CASE WHEN isnan(CAST(CAST(f.markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.markdown1 END, 0.0) AS markdown1, coalesce(CASE WHEN isnan(CAST(CAST(f.markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.markdown2 END, 0.0) AS markdown2,
           coalesce(CASE WHEN isnan(CAST(CAST(f.markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.markdown3 END, 0.0) AS markdown3, coalesce(CASE WHEN isnan(CAST(CAST(f.markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.markdown4 END, 0.0) AS markdown4,
           coalesce(CASE WHEN isnan(CAST(CAST(f.markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.markdown5 END, 0.0) AS markdown5, CASE WHEN isnan(CAST(CAST(f.cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.cpi END AS cpi, CASE WHEN isnan(CAST(CAST(f.unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE f.unemployment END AS unemployment,
           f.is_holiday AS is_holiday_features, p.type, p.size
    FROM dept_weekly w
    LEFT JOIN store_weekly_features f ON f.store IS NOT DISTINCT FROM w.store AND CAST(CASE WHEN regexp_full_match(f.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(f.date, '%Y-%m-%d') END AS DATE) IS NOT DISTINCT FROM CAST(CASE WHEN regexp_full_match(w.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(w.date, '%Y-%m-%d') END AS DATE)
    LEFT JOIN store_profiles p ON p.store IS NOT DISTINCT FROM w.store
)
SELECT store, dept, date,
       coalesce(weekly_sales, last_value(weekly_sales IGNORE NULLS) OVER b, first_value(weekly_sales IGNORE NULLS) OVER a) AS weekly_sales,
       coalesce(is_holiday, last_value(is_holiday IGNORE NULLS) OVER b, first_value(is_holiday IGNORE NULLS) OVER a) AS is_holiday,
       coalesce(temperature, last_value(temperature IGNORE NULLS) OVER b, first_value(temperature IGNORE NULLS) OVER a) AS temperature,
       coalesce(fuel_price, last_value(fuel_price IGNORE NULLS) OVER b, first_value(fuel_price IGNORE NULLS) OVER a) AS fuel_price,
       markdown1, markdown2, markdown3, markdown4, markdown5,
       coalesce(cpi, last_value(cpi IGNORE NULLS) OVER b, first_value(cpi IGNORE NULLS) OVER a) AS cpi,
       coalesce(unemployment, last_value(unemployment IGNORE NULLS) OVER b, first_value(unemployment IGNORE NULLS) OVER a) AS unemployment,
       coalesce(is_holiday_features, last_value(is_holiday_features IGNORE NULLS) OVER b, first_value(is_holiday_features IGNORE NULLS) OVER a) AS is_holiday_features,
       coalesce(type, last_value(type IGNORE NULLS) OVER b, first_value(type IGNORE NULLS) OVER a) AS type,
       coalesce(size, last_value(size IGNORE NULLS) OVER b, first_value(size IGNORE NULLS) OVER a) AS size,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(week(date) AS INTEGER) AS week, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM j
WINDOW b AS (ORDER BY store, dept, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       a AS (ORDER BY store, dept, date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
