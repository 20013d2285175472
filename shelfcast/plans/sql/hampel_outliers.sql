-- Current units sold compared with the median of the last 30 rows of the same series.
WITH parsed AS (
    SELECT store_id, product_id, units_sold, loaded_at,
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date
    FROM store_product_daily
), cur AS (
    SELECT DISTINCT ON (store_id, product_id, date) store_id, product_id, date, units_sold
    FROM parsed WHERE date IS NOT NULL ORDER BY store_id, product_id, date, loaded_at DESC
), framed AS (
    SELECT *, list(units_sold) FILTER (units_sold IS NOT NULL) OVER (
               PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS recent
    FROM cur
), centred AS (
    SELECT *, CAST(list_aggregate(recent, 'median') AS DOUBLE) AS median FROM framed
), scored AS (
    SELECT *, 1.4826::DOUBLE * list_aggregate(list_transform(recent, lambda x: abs(x - median)), 'median') AS deviation FROM centred
)
SELECT store_id, product_id, date, units_sold, median, deviation,
       coalesce(abs(units_sold - median) > 3.0::DOUBLE * deviation, false) AS is_outlier,
       CASE WHEN abs(units_sold - median) > 3.0::DOUBLE * deviation
            THEN CASE WHEN units_sold < median THEN median - 3.0::DOUBLE * deviation ELSE median + 3.0::DOUBLE * deviation END
            ELSE CAST(units_sold AS DOUBLE) END AS capped
FROM scored
