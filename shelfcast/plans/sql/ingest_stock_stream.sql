-- Final current stock table after streaming the whole feed: valid ISO dates only, latest loaded_at per key.
SELECT store_id, product_id, date, on_hand, on_order, unit_cost, loaded_at FROM (
    SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, on_hand, on_order, CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END AS unit_cost, loaded_at,
           row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
    FROM stock_levels WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
WHERE rn = 1
