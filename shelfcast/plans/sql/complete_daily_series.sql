-- One row per series and calendar day between its first and last current row; on days without a row nothing was sold.
WITH cur AS (
    SELECT * EXCLUDE (day) REPLACE (day AS date) FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS day FROM store_product_daily)
    WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, product_id, day ORDER BY loaded_at DESC) = 1
),
days AS (
    SELECT store_id, product_id, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM cur GROUP BY store_id, product_id
)
SELECT d.store_id, d.product_id, d.date, CASE WHEN c.date IS NULL THEN 0 ELSE c.units_sold END AS units_sold,
       CASE WHEN c.date IS NULL THEN 0.0 ELSE CASE WHEN isnan(CAST(CAST(c.revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE c.revenue END END AS revenue, c.date IS NOT NULL AS has_row
FROM days d LEFT JOIN cur c
ON c.store_id = d.store_id AND c.product_id IS NOT DISTINCT FROM d.product_id AND c.date = d.date
