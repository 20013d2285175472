-- Store conditions of the weeks from 2025 on, scaled by mean and population deviation of the weeks before.
WITH conditions AS (
    SELECT store, CAST(date AS DATE) AS date,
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
training AS (SELECT * FROM conditions WHERE date < DATE '2025-01-01')
SELECT store, date,
       (temperature - (SELECT avg(temperature) FROM training)) / (SELECT CASE WHEN min(temperature) = max(temperature) THEN 1 ELSE stddev_pop(temperature) END FROM training) AS temperature,
       (fuel_price - (SELECT avg(fuel_price) FROM training)) / (SELECT CASE WHEN min(fuel_price) = max(fuel_price) THEN 1 ELSE stddev_pop(fuel_price) END FROM training) AS fuel_price,
       (markdown1 - (SELECT avg(markdown1) FROM training)) / (SELECT CASE WHEN min(markdown1) = max(markdown1) THEN 1 ELSE stddev_pop(markdown1) END FROM training) AS markdown1,
       (markdown2 - (SELECT avg(markdown2) FROM training)) / (SELECT CASE WHEN min(markdown2) = max(markdown2) THEN 1 ELSE stddev_pop(markdown2) END FROM training) AS markdown2,
       (markdown3 - (SELECT avg(markdown3) FROM training)) / (SELECT CASE WHEN min(markdown3) = max(markdown3) THEN 1 ELSE stddev_pop(markdown3) END FROM training) AS markdown3,
       (markdown4 - (SELECT avg(markdown4) FROM training)) / (SELECT CASE WHEN min(markdown4) = max(markdown4) THEN 1 ELSE stddev_pop(markdown4) END FROM training) AS markdown4,
       (markdown5 - (SELECT avg(markdown5) FROM training)) / (SELECT CASE WHEN min(markdown5) = max(markdown5) THEN 1 ELSE stddev_pop(markdown5) END FROM training) AS markdown5,
       (cpi - (SELECT avg(cpi) FROM training)) / (SELECT CASE WHEN min(cpi) = max(cpi) THEN 1 ELSE stddev_pop(cpi) END FROM training) AS cpi,
       (unemployment - (SELECT avg(unemployment) FROM training)) / (SELECT CASE WHEN min(unemployment) = max(unemployment) THEN 1 ELSE stddev_pop(unemployment) END FROM training) AS unemployment
FROM conditions WHERE date >= DATE '2025-01-01'
