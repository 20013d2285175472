-- The stock feed as a typed table: rows whose date is NULL or valid ISO, date parsed, NaN as NULL.
SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, on_hand, on_order, CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END AS unit_cost, loaded_at
FROM stock_levels WHERE date IS NULL OR CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL
