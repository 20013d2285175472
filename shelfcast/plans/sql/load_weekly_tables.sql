-- Rows read, loaded and rejected per weekly input; a row is rejected for a missing key or malformed date text.
SELECT 'dept_weekly' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE store IS NOT NULL AND dept IS NOT NULL AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL) AS rows_loaded,
       count(*) FILTER (WHERE NOT (store IS NOT NULL AND dept IS NOT NULL AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL)) AS rows_rejected
FROM dept_weekly
UNION ALL
SELECT 'dept_weekly_holdout', count(*),
       count(*) FILTER (WHERE store IS NOT NULL AND dept IS NOT NULL AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL),
       count(*) FILTER (WHERE NOT (store IS NOT NULL AND dept IS NOT NULL AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL))
FROM dept_weekly_holdout
UNION ALL
SELECT 'store_weekly_features', count(*),
       count(*) FILTER (WHERE store IS NOT NULL AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL),
       count(*) FILTER (WHERE NOT (store IS NOT NULL AND CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) IS NOT NULL))
FROM store_weekly_features
UNION ALL
SELECT 'store_profiles', count(*), count(*) FILTER (WHERE store IS NOT NULL), count(*) FILTER (WHERE store IS NULL)
FROM store_profiles
