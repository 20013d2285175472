-- Per (store, dept): 30 rows of [sales, temperature, first markdown] as input and the next 7 as target.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly),
f AS (SELECT DISTINCT store, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END AS temperature, CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END AS markdown1
      FROM store_weekly_features),
j AS (
    SELECT w.store, w.dept, w.date, [w.weekly_sales, f.temperature, coalesce(f.markdown1, 0.0)] AS v
    FROM w LEFT JOIN f ON f.store IS NOT DISTINCT FROM w.store AND f.date IS NOT DISTINCT FROM w.date
),
s AS (
    SELECT store, dept, CAST(row_number() OVER o - 1 AS BIGINT) AS sample_index,
           list(v) OVER (o ROWS BETWEEN CURRENT ROW AND 36 FOLLOWING) AS vals
    FROM j WINDOW o AS (PARTITION BY store, dept ORDER BY date)
)
SELECT store, dept, sample_index, CAST(list_slice(vals, 1, 30) AS DOUBLE[][]) AS x,
       CAST(list_slice(vals, 31, 37) AS DOUBLE[][]) AS y
FROM s WHERE len(vals) = 37
