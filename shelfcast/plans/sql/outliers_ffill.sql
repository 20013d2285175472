-- Current units sold with interquartile-range outliers blanked and every gap filled from the last good value
-- of the same series.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
q AS (SELECT quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3 FROM cur),
b AS (SELECT store_id, product_id, date,
             CASE WHEN units_sold < q1 - 1.5 * (q3 - q1) OR units_sold > q3 + 1.5 * (q3 - q1) THEN NULL
                  ELSE units_sold END AS units_sold
      FROM cur, q)
SELECT store_id, product_id, date,
       coalesce(units_sold, last_value(units_sold IGNORE NULLS) OVER (PARTITION BY store_id, product_id ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS units_sold
FROM b
