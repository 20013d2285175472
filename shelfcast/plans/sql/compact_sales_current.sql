-- Current sales over two deliveries of the feed; of rows with the same load time, the later delivery's is kept.
WITH rows AS (
    SELECT *, 1 AS delivery FROM store_product_daily
    UNION ALL BY NAME
    SELECT *, 2 AS delivery FROM store_product_followup
)
SELECT store_id, product_id, day AS date, units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue,
       CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price, on_promo, loaded_at
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM rows)
WHERE day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, product_id, day ORDER BY loaded_at DESC, delivery DESC) = 1
