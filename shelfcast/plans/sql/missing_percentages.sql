-- Missing percentage of each sales feed column that has any missing value.
WITH m AS (
    SELECT count(*) AS n,
           count(*) - count(store_id) AS store_id, count(*) - count(product_id) AS product_id,
           count(*) - count(date) AS date, count(*) - count(units_sold) AS units_sold,
           count(*) - count(CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END) AS revenue, count(*) - count(CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END) AS unit_price,
           count(*) - count(on_promo) AS on_promo, count(*) - count(loaded_at) AS loaded_at
    FROM store_product_daily
),
u AS (UNPIVOT (SELECT * EXCLUDE (n) FROM m) ON COLUMNS(*) INTO NAME column_name VALUE missing)
SELECT column_name, 100.0 * missing / (SELECT n FROM m) AS missing_pct FROM u WHERE missing > 0
