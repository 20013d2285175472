-- Current sales ordered by date, store_id, product_id (NULL last): the first floor(0.8 n) rows train, the rest test.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
r AS (SELECT *, row_number() OVER (ORDER BY date, store_id NULLS LAST, product_id NULLS LAST) - 1 AS pos,
             count(*) OVER () AS n FROM cur)
SELECT store_id, product_id, date, units_sold,
       CASE WHEN pos < floor(n * (1 - 0.2::DOUBLE)) THEN 'train' ELSE 'test' END AS split
FROM r
