-- Every weekly sales row with its store's format and size.
SELECT w.store, w.dept, CAST(CASE WHEN regexp_full_match(w.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(w.date, '%Y-%m-%d') END AS DATE) AS date, w.weekly_sales, w.is_holiday, p.type, p.size
FROM dept_weekly w LEFT JOIN store_profiles p ON p.store IS NOT DISTINCT FROM w.store
