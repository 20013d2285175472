-- Repeated rows of the sales feed on all columns and on the store, product and date key.
SELECT 'all' AS subset, (SELECT count(*) FROM store_product_daily)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_product_daily) t) AS duplicate_rows
UNION ALL
SELECT 'store_id,product_id,date', (SELECT count(*) FROM store_product_daily)
       - (SELECT count(*) FROM (SELECT DISTINCT store_id, product_id, date FROM store_product_daily) t)
