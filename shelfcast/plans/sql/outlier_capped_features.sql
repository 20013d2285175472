-- Units sold capped at the quartile fences, then lags and a 7-row mean of the capped values per series.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CAST(units_sold AS DOUBLE) AS units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
q AS (SELECT quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3 FROM cur),
c AS (SELECT store_id, product_id, date,
             CASE WHEN units_sold < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
                  WHEN units_sold > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
                  ELSE units_sold END AS capped
      FROM cur, q)
SELECT store_id, product_id, date, capped, lag(capped, 1) OVER s AS lag_1, lag(capped, 7) OVER s AS lag_7,
       avg(capped) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7
FROM c WINDOW s AS (PARTITION BY store_id, product_id ORDER BY date)
