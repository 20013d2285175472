-- Units sold 1, 7, 14 and 30 rows earlier within each (store_id, product_id) series of current sales.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
)
SELECT store_id, product_id, date, units_sold,
       CAST(lag(units_sold, 1) OVER s AS DOUBLE) AS units_sold_lag_1, CAST(lag(units_sold, 7) OVER s AS DOUBLE) AS units_sold_lag_7,
       CAST(lag(units_sold, 14) OVER s AS DOUBLE) AS units_sold_lag_14, CAST(lag(units_sold, 30) OVER s AS DOUBLE) AS units_sold_lag_30
FROM cur WINDOW s AS (PARTITION BY store_id, product_id ORDER BY date)
