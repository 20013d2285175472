-- Holdout weeks with store conditions (markdowns zero-filled), store attributes and calendar columns.
WITH h AS (SELECT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, is_holiday FROM dept_weekly_holdout),
f AS (
    SELECT store, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, temperature, fuel_price,
           coalesce(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END, 0.0) AS markdown1, coalesce(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END, 0.0) AS markdown2,
           coalesce(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END, 0.0) AS markdown3, coalesce(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END, 0.0) AS markdown4,
           coalesce(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END, 0.0) AS markdown5, cpi, unemployment, is_holiday AS is_holiday_features
    FROM store_weekly_features
)
SELECT h.store, h.dept, h.date, h.is_holiday, f.temperature, f.fuel_price,
       coalesce(f.markdown1, 0.0) AS markdown1, coalesce(f.markdown2, 0.0) AS markdown2,
       coalesce(f.markdown3, 0.0) AS markdown3, coalesce(f.markdown4, 0.0) AS markdown4,
       coalesce(f.markdown5, 0.0) AS markdown5, f.cpi, f.unemployment, f.is_holiday_features, p.type, p.size,
       CAST(year(h.date) AS INTEGER) AS year, CAST(month(h.date) AS INTEGER) AS month,
       CAST(week(h.date) AS INTEGER) AS week, CAST(isodow(h.date) - 1 AS INTEGER) AS day_of_week,
       CAST(quarter(h.date) AS INTEGER) AS quarter
FROM h
LEFT JOIN f ON f.store IS NOT DISTINCT FROM h.store AND f.date IS NOT DISTINCT FROM h.date
LEFT JOIN store_profiles p ON p.store IS NOT DISTINCT FROM h.store
