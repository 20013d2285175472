-- Samples of 30 input and 7 target rows of units sold, stride one, within each series of current sales.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CAST(units_sold AS DOUBLE) AS units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
s AS (
    SELECT store_id, product_id, CAST(row_number() OVER o - 1 AS BIGINT) AS sample_index,
           list(units_sold) OVER (o ROWS BETWEEN CURRENT ROW AND 36 FOLLOWING) AS vals
    FROM cur WINDOW o AS (PARTITION BY store_id, product_id ORDER BY date)
)
SELECT store_id, product_id, sample_index, CAST(list_slice(vals, 1, 30) AS DOUBLE[]) AS x,
       CAST(list_slice(vals, 31, 37) AS DOUBLE[]) AS y
FROM s WHERE len(vals) = 37
