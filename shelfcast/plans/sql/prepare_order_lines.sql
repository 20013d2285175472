-- Order lines with part attributes, numeric gaps filled with the mean over all joined rows, calendar and seasonal columns.
WITH j AS (
    SELECT l_orderkey, l_partkey, l_linenumber, CASE WHEN isnan(CAST(CAST(l_quantity AS VARCHAR) AS DOUBLE)) THEN NULL ELSE l_quantity END AS l_quantity, CASE WHEN isnan(CAST(CAST(l_extendedprice AS VARCHAR) AS DOUBLE)) THEN NULL ELSE l_extendedprice END AS l_extendedprice,
           p_brand, p_type, CAST(p_size AS DOUBLE) AS p_size, CASE WHEN isnan(CAST(CAST(p_retailprice AS VARCHAR) AS DOUBLE)) THEN NULL ELSE p_retailprice END AS p_retailprice,
           CAST(l_shipdate AS DATE) AS d
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
)
SELECT l_orderkey, l_partkey, l_linenumber, coalesce(l_quantity, avg(l_quantity) OVER ()) AS l_quantity,
       coalesce(l_extendedprice, avg(l_extendedprice) OVER ()) AS l_extendedprice, p_brand, p_type,
       coalesce(p_size, avg(p_size) OVER ()) AS p_size, coalesce(p_retailprice, avg(p_retailprice) OVER ()) AS p_retailprice,
       d AS ship_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(week(d) AS INTEGER) AS week, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CASE WHEN isodow(d) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * month(d) / 12) AS month_sin, cos(2 * pi() * month(d) / 12) AS month_cos,
       sin(2 * pi() * (isodow(d) - 1) / 7) AS day_of_week_sin, cos(2 * pi() * (isodow(d) - 1) / 7) AS day_of_week_cos
FROM j
