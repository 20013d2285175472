-- Every pair of a loaded sales row and a loaded stock row with equal store, product and day (NULL matches NULL).
WITH s AS (
    SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price,
           on_promo, loaded_at AS loaded_at_x
    FROM store_product_daily WHERE date IS NULL OR CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL
),
k AS (
    SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, on_hand, on_order, CASE WHEN isnan(CAST(CAST(unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_cost END AS unit_cost, loaded_at AS loaded_at_y
    FROM stock_levels WHERE date IS NULL OR CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL
)
SELECT s.store_id, s.product_id, s.date, s.units_sold, s.revenue, s.unit_price, s.on_promo, s.loaded_at_x,
       k.on_hand, k.on_order, k.unit_cost, k.loaded_at_y
FROM s JOIN k ON k.store_id IS NOT DISTINCT FROM s.store_id AND k.product_id IS NOT DISTINCT FROM s.product_id
     AND k.date IS NOT DISTINCT FROM s.date
