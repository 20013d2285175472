-- Per-series daily features of current sales with the latest product revision's category and base price.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CAST(units_sold AS DOUBLE) AS units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue,
               on_promo, row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
p AS (
    SELECT product_id, category, CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END AS base_price FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_catalog) t
    WHERE rn = 1
)
SELECT c.store_id, c.product_id, c.date, c.units_sold, c.revenue, c.on_promo, p.category, p.base_price,
       CAST(isodow(c.date) - 1 AS INTEGER) AS day_of_week,
       CASE WHEN isodow(c.date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       lag(c.units_sold, 1) OVER s AS lag_1, lag(c.units_sold, 7) OVER s AS lag_7,
       avg(c.units_sold) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
       max(c.units_sold) OVER (s ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS max_7,
       avg(c.units_sold) OVER (s ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30
FROM cur c LEFT JOIN p ON p.product_id IS NOT DISTINCT FROM c.product_id
WINDOW s AS (PARTITION BY c.store_id, c.product_id ORDER BY c.date)
