-- Trailing 7, 14 and 30-row statistics of units sold within each series of current sales.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
)
SELECT store_id, product_id, date, units_sold,
       avg(units_sold) OVER f7 AS units_sold_rolling_mean_7, stddev_samp(units_sold) OVER f7 AS units_sold_rolling_std_7,
       CAST(min(units_sold) OVER f7 AS DOUBLE) AS units_sold_rolling_min_7, CAST(max(units_sold) OVER f7 AS DOUBLE) AS units_sold_rolling_max_7,
       avg(units_sold) OVER f14 AS units_sold_rolling_mean_14, stddev_samp(units_sold) OVER f14 AS units_sold_rolling_std_14,
       CAST(min(units_sold) OVER f14 AS DOUBLE) AS units_sold_rolling_min_14, CAST(max(units_sold) OVER f14 AS DOUBLE) AS units_sold_rolling_max_14,
       avg(units_sold) OVER f30 AS units_sold_rolling_mean_30, stddev_samp(units_sold) OVER f30 AS units_sold_rolling_std_30,
       CAST(min(units_sold) OVER f30 AS DOUBLE) AS units_sold_rolling_min_30, CAST(max(units_sold) OVER f30 AS DOUBLE) AS units_sold_rolling_max_30
FROM cur
WINDOW f7 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       f14 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
       f30 AS (PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
