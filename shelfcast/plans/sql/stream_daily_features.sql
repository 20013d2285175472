-- Final per-series features after streaming the whole feed: previous row's units and a 7-row trailing mean.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CAST(units_sold AS DOUBLE) AS units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
)
SELECT store_id, product_id, date, units_sold, lag(units_sold, 1) OVER s AS lag_1,
       avg(units_sold) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7
FROM cur WINDOW s AS (PARTITION BY store_id, product_id ORDER BY date)
