-- The numeric columns of the raw sales feed.
SELECT store_id, product_id, units_sold, revenue, unit_price FROM store_product_daily
