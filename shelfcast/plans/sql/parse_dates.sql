-- Each distinct date text of the sales feed with the day it names and whether it is valid ISO.
SELECT date AS date_text, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date,
       CASE WHEN date IS NULL THEN NULL ELSE CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL END AS is_valid
FROM (SELECT DISTINCT date FROM store_product_daily) t
