-- Per sales measure of current sales: exact quartile fences, mean, sample deviation and outlier counts.
WITH cur AS (
    SELECT * FROM (
        SELECT CAST(units_sold AS DOUBLE) AS units_sold, CASE WHEN isnan(CAST(CAST(revenue AS VARCHAR) AS DOUBLE)) THEN NULL ELSE revenue END AS revenue, CASE WHEN isnan(CAST(CAST(unit_price AS VARCHAR) AS DOUBLE)) THEN NULL ELSE unit_price END AS unit_price,
               row_number() OVER (PARTITION BY store_id, product_id, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) ORDER BY loaded_at DESC) AS rn
        FROM store_product_daily WHERE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) t
    WHERE rn = 1
),
v AS (
    SELECT 'units_sold' AS column_name, units_sold AS v FROM cur
    UNION ALL SELECT 'revenue', revenue FROM cur
    UNION ALL SELECT 'unit_price', unit_price FROM cur
),
s AS (
    SELECT column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
           avg(v) AS mean, stddev_samp(v) AS std
    FROM v GROUP BY column_name
)
SELECT s.column_name, s.n, s.q1, s.q3, s.q1 - 1.5 * (s.q3 - s.q1) AS lower_fence, s.q3 + 1.5 * (s.q3 - s.q1) AS upper_fence,
       (SELECT count(*) FROM v WHERE v.column_name = s.column_name
            AND (v.v < s.q1 - 1.5 * (s.q3 - s.q1) OR v.v > s.q3 + 1.5 * (s.q3 - s.q1))) AS iqr_outliers,
       s.mean, s.std,
       (SELECT count(*) FROM v WHERE v.column_name = s.column_name AND s.std > 0
            AND abs(v.v - s.mean) / s.std > 3) AS zscore_outliers
FROM s
