-- The latest revision of each product.
SELECT product_id, product_name, category, subcategory, brand, pack_size, CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END AS base_price, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM product_catalog) t
WHERE rn = 1
