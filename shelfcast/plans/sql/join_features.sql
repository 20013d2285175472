-- Every weekly sales row with every condition row of the same store and parsed date.
WITH w AS (
    SELECT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, weekly_sales, is_holiday FROM dept_weekly
), f AS (
    SELECT store, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, temperature, fuel_price, markdown1, markdown2, markdown3, markdown4,
           markdown5, cpi, unemployment, is_holiday AS is_holiday_features
    FROM store_weekly_features
)
SELECT w.store, w.dept, w.date, w.weekly_sales, w.is_holiday, f.temperature, f.fuel_price, f.markdown1,
       f.markdown2, f.markdown3, f.markdown4, f.markdown5, f.cpi, f.unemployment, f.is_holiday_features
FROM w LEFT JOIN f ON f.store IS NOT DISTINCT FROM w.store AND f.date IS NOT DISTINCT FROM w.date
