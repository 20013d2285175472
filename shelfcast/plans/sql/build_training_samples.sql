-- Current units sold capped at the quartile fences, standardised with the population deviation, and cut into
-- 30-row inputs with 7-row targets per series.
WITH cur AS (
    SELECT * FROM (
        SELECT store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CAST(units_sold AS DOUBLE) AS units_sold,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
q AS (SELECT quantile_cont(units_sold, 0.25) AS q1, quantile_cont(units_sold, 0.75) AS q3 FROM cur),
c AS (SELECT store_id, product_id, date,
             CASE WHEN units_sold < q1 - 1.5 * (q3 - q1) THEN q1 - 1.5 * (q3 - q1)
                  WHEN units_sold > q3 + 1.5 * (q3 - q1) THEN q3 + 1.5 * (q3 - q1)
                  ELSE units_sold END AS v
      FROM cur, q),
st AS (SELECT avg(v) AS m, stddev_pop(v) AS s, min(v) AS lo, max(v) AS hi FROM c),
z AS (SELECT store_id, product_id, date,
             CASE WHEN st.lo = st.hi OR st.s = 0 THEN v - st.m ELSE (v - st.m) / st.s END AS z FROM c, st),
w AS (
    SELECT store_id, product_id, CAST(row_number() OVER o - 1 AS BIGINT) AS sample_index,
           list(z) OVER (o ROWS BETWEEN CURRENT ROW AND 36 FOLLOWING) AS vals
    FROM z WINDOW o AS (PARTITION BY store_id, product_id ORDER BY date)
)
SELECT store_id, product_id, sample_index, CAST(list_slice(vals, 1, 30) AS DOUBLE[]) AS x,
       CAST(list_slice(vals, 31, 37) AS DOUBLE[]) AS y
FROM w WHERE len(vals) = 37
