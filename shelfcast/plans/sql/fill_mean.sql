-- Current sales with missing units, revenue and price replaced by the column mean over all current rows.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
)
SELECT store_id, product_id, date,
       coalesce(CAST(units_sold AS DOUBLE), avg(units_sold) OVER ()) AS units_sold,
       coalesce(revenue, avg(revenue) OVER ()) AS revenue,
       coalesce(unit_price, avg(unit_price) OVER ()) AS unit_price
FROM cur
