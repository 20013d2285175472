-- Every raw sales row with every catalog revision of its product.
SELECT s.store_id, s.product_id, s.date, s.units_sold, s.revenue, s.unit_price, s.on_promo, s.loaded_at,
       p.product_name, p.category, p.subcategory, p.brand, p.pack_size, p.base_price, p.updated_at
FROM store_product_daily s LEFT JOIN product_catalog p ON p.product_id IS NOT DISTINCT FROM s.product_id
