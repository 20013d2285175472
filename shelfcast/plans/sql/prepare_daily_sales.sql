-- Loaded sales with every catalog revision of the product, numeric gaps filled with column means over the joined
-- rows, plus calendar and weekend columns.
WITH j AS (
    SELECT s.store_id, s.product_id, CAST(CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s.date, '%Y-%m-%d') END AS DATE) AS date, CAST(s.units_sold AS DOUBLE) AS units_sold,
           CASE WHEN isnan(CAST(CAST(s.revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE s.revenue END AS revenue, CASE WHEN isnan(CAST(CAST(s.unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE s.unit_price END AS unit_price, s.on_promo, s.loaded_at, p.product_name,
           p.category, p.subcategory, p.brand, CAST(p.pack_size AS DOUBLE) AS pack_size, CASE WHEN isnan(CAST(CAST(p.base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE p.base_price END AS base_price,
           p.updated_at
    FROM store_product_daily s LEFT JOIN product_catalog p ON p.product_id IS NOT DISTINCT FROM s.product_id
    WHERE s.date IS NULL OR CAST(CASE WHEN regexp_full_match(s.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s.date, '%Y-%m-%d') END AS DATE) IS NOT NULL
)
SELECT store_id, product_id, date,
       coalesce(units_sold, avg(units_sold) OVER ()) AS units_sold, coalesce(revenue, avg(revenue) OVER ()) AS revenue,
       coalesce(unit_price, avg(unit_price) OVER ()) AS unit_price, on_promo, loaded_at, product_name, category,
       subcategory, brand, coalesce(pack_size, avg(pack_size) OVER ()) AS pack_size,
       coalesce(base_price, avg(base_price) OVER ()) AS base_price, updated_at,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(week(date) AS INTEGER) AS week,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM j
