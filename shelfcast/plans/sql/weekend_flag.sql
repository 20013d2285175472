-- Each distinct parsed stock snapshot day (NULL for missing or invalid text) with its weekend flag.
SELECT date, CASE WHEN isodow(date) IN (6, 7) THEN 1 ELSE 0 END AS is_weekend
FROM (SELECT DISTINCT CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date FROM stock_levels) t
