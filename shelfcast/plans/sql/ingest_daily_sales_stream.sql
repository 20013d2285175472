-- Final current sales table after streaming the whole feed: valid ISO dates only, latest loaded_at per
-- (store_id, product_id, date), NaN as NULL.
SELECT store_id, product_id, date, units_sold, revenue, unit_price, on_promo, loaded_at FROM (
    SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price,
           on_promo, loaded_at,
           row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
    FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
WHERE rn = 1
