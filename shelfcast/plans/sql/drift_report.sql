-- Missing shares, means and the largest distance of the cumulative shares of training and holdout weeks.
WITH rows AS (
    SELECT 'temperature' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(temperature AS VARCHAR) AS DOUBLE)) THEN temperature END AS v FROM store_weekly_features
    UNION ALL SELECT 'fuel_price' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(fuel_price AS VARCHAR) AS DOUBLE)) THEN fuel_price END AS v FROM store_weekly_features
    UNION ALL SELECT 'markdown1' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(markdown1 AS VARCHAR) AS DOUBLE)) THEN markdown1 END AS v FROM store_weekly_features
    UNION ALL SELECT 'markdown2' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(markdown2 AS VARCHAR) AS DOUBLE)) THEN markdown2 END AS v FROM store_weekly_features
    UNION ALL SELECT 'markdown3' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(markdown3 AS VARCHAR) AS DOUBLE)) THEN markdown3 END AS v FROM store_weekly_features
    UNION ALL SELECT 'markdown4' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(markdown4 AS VARCHAR) AS DOUBLE)) THEN markdown4 END AS v FROM store_weekly_features
    UNION ALL SELECT 'markdown5' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(markdown5 AS VARCHAR) AS DOUBLE)) THEN markdown5 END AS v FROM store_weekly_features
    UNION ALL SELECT 'cpi' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(cpi AS VARCHAR) AS DOUBLE)) THEN cpi END AS v FROM store_weekly_features
    UNION ALL SELECT 'unemployment' AS column_name, date >= '2025-01-01' AS holdout, CASE WHEN NOT isnan(CAST(CAST(unemployment AS VARCHAR) AS DOUBLE)) THEN unemployment END AS v FROM store_weekly_features
), ends AS (
    SELECT column_name, v,
           (SELECT avg(CASE WHEN b.v <= a.v THEN 1.0 ELSE 0.0 END) FROM rows b WHERE b.column_name = a.column_name AND NOT b.holdout AND b.v IS NOT NULL) AS train,
           (SELECT avg(CASE WHEN b.v <= a.v THEN 1.0 ELSE 0.0 END) FROM rows b WHERE b.column_name = a.column_name AND b.holdout AND b.v IS NOT NULL) AS later
    FROM (SELECT DISTINCT column_name, v FROM rows WHERE v IS NOT NULL) a
)
SELECT column_name,
       100.0::DOUBLE * avg(CASE WHEN v IS NULL THEN 1 ELSE 0 END) FILTER (NOT holdout) AS train_missing_pct,
       100.0::DOUBLE * avg(CASE WHEN v IS NULL THEN 1 ELSE 0 END) FILTER (holdout) AS holdout_missing_pct,
       avg(v) FILTER (NOT holdout) AS train_mean, avg(v) FILTER (holdout) AS holdout_mean,
       (SELECT max(abs(train - later)) FROM ends e WHERE e.column_name = rows.column_name) AS distance
FROM rows GROUP BY column_name
