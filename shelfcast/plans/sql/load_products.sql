-- The product master as delivered, NaN prices as NULL.
SELECT product_id, product_name, category, subcategory, brand, pack_size, CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END AS base_price, updated_at
FROM product_catalog
