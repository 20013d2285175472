-- Current sales filled down the whole table ordered by store_id, product_id (NULL last), date: nearest earlier
-- value, else nearest later one, crossing series.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price,
               on_promo, row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
)
SELECT store_id, product_id, date,
       coalesce(units_sold, last_value(units_sold IGNORE NULLS) OVER b, first_value(units_sold IGNORE NULLS) OVER a) AS units_sold,
       coalesce(revenue, last_value(revenue IGNORE NULLS) OVER b, first_value(revenue IGNORE NULLS) OVER a) AS revenue,
       coalesce(unit_price, last_value(unit_price IGNORE NULLS) OVER b, first_value(unit_price IGNORE NULLS) OVER a) AS unit_price,
       coalesce(on_promo, last_value(on_promo IGNORE NULLS) OVER b, first_value(on_promo IGNORE NULLS) OVER a) AS on_promo
FROM cur
WINDOW b AS (ORDER BY store_id NULLS LAST, product_id NULLS LAST, date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       a AS (ORDER BY store_id NULLS LAST, product_id NULLS LAST, date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
