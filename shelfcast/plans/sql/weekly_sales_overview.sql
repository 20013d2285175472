-- Per store, department and week: sales, store type, first markdown (0 when absent),
-- previous row's sales and the mean of the last seven rows' sales within the series.
WITH weekly AS (
    SELECT DISTINCT store, dept,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date,
           CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales
    FROM dept_weekly
),
store_week AS (
    SELECT DISTINCT store,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date,
           CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END AS markdown1
    FROM store_weekly_features
)
SELECT w.store, w.dept, w.date, w.weekly_sales, p.type,
       coalesce(f.markdown1, 0.0) AS markdown1,
       lag(w.weekly_sales) OVER s AS prev_sales,
       avg(w.weekly_sales) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_sales_7
FROM weekly w
LEFT JOIN store_profiles p ON p.store IS NOT DISTINCT FROM w.store
LEFT JOIN store_week f ON f.store IS NOT DISTINCT FROM w.store AND f.date IS NOT DISTINCT FROM w.date
WINDOW s AS (PARTITION BY w.store, w.dept ORDER BY w.date)
