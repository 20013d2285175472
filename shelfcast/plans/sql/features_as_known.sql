-- For each series and date, the features of the earlier dates as they had been delivered when the date began.
WITH versions AS (
    SELECT coalesce(product_id, -1) AS series, * EXCLUDE (date),
           CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date
    FROM store_product_daily
), valid AS (
    SELECT DISTINCT series, store_id, product_id, date, units_sold, loaded_at FROM versions WHERE date IS NOT NULL
), days AS (
    SELECT DISTINCT ON (store_id, series, date) * FROM valid ORDER BY store_id, series, date, loaded_at DESC
), known AS (
    SELECT d.store_id, d.series, d.date, v.date AS earlier, arg_max(struct_pack(u := v.units_sold), v.loaded_at).u AS units
    FROM days d JOIN valid v ON v.store_id = d.store_id AND v.series = d.series AND v.date < d.date AND v.loaded_at < d.date
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, series, date ORDER BY earlier DESC) AS k FROM known
), features AS (
    SELECT store_id, series, date, count(*) AS known_days, max(earlier) AS last_date, max(units) FILTER (k = 1) AS lag_1,
           max(units) FILTER (k = 7) AS lag_7, avg(units) FILTER (k <= 7) AS mean_7, avg(units) FILTER (k <= 30) AS mean_30
    FROM numbered GROUP BY ALL
)
SELECT d.store_id, d.product_id, d.date, d.units_sold, coalesce(known_days, 0) AS known_days, last_date, lag_1, lag_7, mean_7, mean_30
FROM days d LEFT JOIN features USING (store_id, series, date)
