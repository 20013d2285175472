-- Calendar fields of each distinct valid sales date.
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(week(date) AS INTEGER) AS week, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       CAST(quarter(date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date FROM store_product_daily) t WHERE date IS NOT NULL
