-- Standard and min-max statistics of five weekly store condition columns.
WITH v AS (
    SELECT 'temperature' AS column_name, CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END AS v FROM store_weekly_features
    UNION ALL SELECT 'fuel_price', CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END FROM store_weekly_features
    UNION ALL SELECT 'markdown1', CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END FROM store_weekly_features
    UNION ALL SELECT 'cpi', CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END FROM store_weekly_features
    UNION ALL SELECT 'unemployment', CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END FROM store_weekly_features
),
s AS (SELECT column_name, count(v) AS n, avg(v) AS m, stddev_pop(v) AS sd, min(v) AS lo, max(v) AS hi
      FROM v GROUP BY column_name)
SELECT 'standard' AS method, column_name, n, m AS center,
       CASE WHEN lo = hi OR sd = 0 THEN 1.0 ELSE sd END AS scale FROM s
UNION ALL
SELECT 'minmax', column_name, n, lo, CASE WHEN lo = hi THEN 1.0 ELSE hi - lo END FROM s
