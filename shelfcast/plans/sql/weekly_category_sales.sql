-- Current sales per store, product category and week ending on a Friday.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS day, units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
product AS (SELECT product_id, arg_max(category, updated_at) AS category FROM product_catalog GROUP BY product_id)
SELECT c.store_id, p.category, CAST(day + CAST((12 - isodow(day)) % 7 AS INTEGER) AS DATE) AS date,
       CAST(sum(units_sold) AS BIGINT) AS units_sold, sum(revenue) AS weekly_sales, count(DISTINCT c.product_id) AS products
FROM cur c LEFT JOIN product p ON p.product_id = c.product_id
GROUP BY 1, 2, 3
