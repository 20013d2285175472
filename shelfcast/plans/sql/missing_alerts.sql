-- Weekly store condition columns missing in more than 0.5 percent of rows.
WITH m AS (
    SELECT count(*) AS n,
           count(*) - count(store) AS store, count(*) - count(date) AS date,
           count(*) - count(CASE WHEN isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN NULL ELSE temperature END) AS temperature, count(*) - count(CASE WHEN isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE fuel_price END) AS fuel_price,
           count(*) - count(CASE WHEN isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown1 END) AS markdown1, count(*) - count(CASE WHEN isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown2 END) AS markdown2,
           count(*) - count(CASE WHEN isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown3 END) AS markdown3, count(*) - count(CASE WHEN isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown4 END) AS markdown4,
           count(*) - count(CASE WHEN isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN NULL ELSE markdown5 END) AS markdown5, count(*) - count(CASE WHEN isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN NULL ELSE cpi END) AS cpi,
           count(*) - count(CASE WHEN isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unemployment END) AS unemployment, count(*) - count(is_holiday) AS is_holiday
    FROM store_weekly_features
),
u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM m) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, 100.0 * missing / (SELECT n FROM m) AS missing_pct FROM u
WHERE 100.0 * missing / (SELECT n FROM m) > 0.5
