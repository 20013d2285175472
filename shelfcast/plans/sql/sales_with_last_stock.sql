-- Current sales rows with the latest current stock snapshot of the same store and product on or before the day.
WITH sales AS (
    SELECT * EXCLUDE (day) REPLACE (day AS date) FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM store_product_daily)
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, day ORDER BY loaded_at DESC) = 1
),
stock AS (
    SELECT * EXCLUDE (day) REPLACE (day AS date) FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM stock_levels)
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, day ORDER BY loaded_at DESC) = 1
)
SELECT s.store_id, s.product_id, s.date, s.units_sold, CASE WHEN isnan(CAST(CAST(s.revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE s.revenue END AS revenue, k.date AS snapshot_date,
       k.on_hand, k.on_order, CASE WHEN isnan(CAST(CAST(k.unit_cost AS VARCHAR) AS DOUBLE)) THEN NULL ELSE k.unit_cost END AS unit_cost, CAST(s.date - k.date AS INTEGER) AS days_old
FROM sales s LEFT JOIN stock k
ON k.store_id = s.store_id AND k.product_id IS NOT DISTINCT FROM s.product_id AND k.date <= s.date
QUALIFY row_number() OVER (PARTITION BY s.store_id, s.product_id, s.date ORDER BY k.date DESC NULLS LAST) = 1
