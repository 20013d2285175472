-- Type name and present-value count of each product master column.
SELECT 'product_id' AS column_name, 'bigint' AS data_type, count(product_id) AS non_missing FROM product_catalog
UNION ALL SELECT 'product_name', 'string', count(product_name) FROM product_catalog
UNION ALL SELECT 'category', 'string', count(category) FROM product_catalog
UNION ALL SELECT 'subcategory', 'string', count(subcategory) FROM product_catalog
UNION ALL SELECT 'brand', 'string', count(brand) FROM product_catalog
UNION ALL SELECT 'pack_size', 'int', count(pack_size) FROM product_catalog
UNION ALL SELECT 'base_price', 'double', count(CASE WHEN isnan(CAST(CAST(base_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE base_price END) FROM product_catalog
UNION ALL SELECT 'updated_at', 'timestamp_ntz', count(updated_at) FROM product_catalog
