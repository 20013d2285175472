-- Per join: rows of both tables, rows without a partner, pairs of rows with equal keys, and the most partners of one
-- left row. NULL keys are equal, and date text is compared as stored.
SELECT 'features' AS join_name, CAST(sum(l) AS BIGINT) AS left_rows, CAST(sum(r) AS BIGINT) AS right_rows,
       CAST(coalesce(sum(l) FILTER (WHERE r = 0), 0) AS BIGINT) AS left_unmatched,
       CAST(coalesce(sum(r) FILTER (WHERE l = 0), 0) AS BIGINT) AS right_unmatched,
       CAST(sum(l * r) AS BIGINT) AS matched_pairs,
       CAST(coalesce(max(r) FILTER (WHERE l > 0), 0) AS BIGINT) AS max_matches
FROM (SELECT coalesce(a.n, 0) AS l, coalesce(b.n, 0) AS r
      FROM (SELECT store, date, count(*) AS n FROM dept_weekly GROUP BY ALL) a
      FULL JOIN (SELECT store, date, count(*) AS n FROM store_weekly_features GROUP BY ALL) b
      ON a.store IS NOT DISTINCT FROM b.store AND a.date IS NOT DISTINCT FROM b.date)
UNION ALL
SELECT 'stores' AS join_name, CAST(sum(l) AS BIGINT) AS left_rows, CAST(sum(r) AS BIGINT) AS right_rows,
       CAST(coalesce(sum(l) FILTER (WHERE r = 0), 0) AS BIGINT) AS left_unmatched,
       CAST(coalesce(sum(r) FILTER (WHERE l = 0), 0) AS BIGINT) AS right_unmatched,
       CAST(sum(l * r) AS BIGINT) AS matched_pairs,
       CAST(coalesce(max(r) FILTER (WHERE l > 0), 0) AS BIGINT) AS max_matches
FROM (SELECT coalesce(a.n, 0) AS l, coalesce(b.n, 0) AS r
      FROM (SELECT store, count(*) AS n FROM dept_weekly GROUP BY ALL) a
      FULL JOIN (SELECT store, count(*) AS n FROM store_profiles GROUP BY ALL) b
      ON a.store IS NOT DISTINCT FROM b.store)
UNION ALL
SELECT 'products' AS join_name, CAST(sum(l) AS BIGINT) AS left_rows, CAST(sum(r) AS BIGINT) AS right_rows,
       CAST(coalesce(sum(l) FILTER (WHERE r = 0), 0) AS BIGINT) AS left_unmatched,
       CAST(coalesce(sum(r) FILTER (WHERE l = 0), 0) AS BIGINT) AS right_unmatched,
       CAST(sum(l * r) AS BIGINT) AS matched_pairs,
       CAST(coalesce(max(r) FILTER (WHERE l > 0), 0) AS BIGINT) AS max_matches
FROM (SELECT coalesce(a.n, 0) AS l, coalesce(b.n, 0) AS r
      FROM (SELECT product_id, count(*) AS n FROM store_product_daily GROUP BY ALL) a
      FULL JOIN (SELECT product_id, count(*) AS n FROM product_catalog GROUP BY ALL) b
      ON a.product_id IS NOT DISTINCT FROM b.product_id)
UNION ALL
SELECT 'inventory' AS join_name, CAST(sum(l) AS BIGINT) AS left_rows, CAST(sum(r) AS BIGINT) AS right_rows,
       CAST(coalesce(sum(l) FILTER (WHERE r = 0), 0) AS BIGINT) AS left_unmatched,
       CAST(coalesce(sum(r) FILTER (WHERE l = 0), 0) AS BIGINT) AS right_unmatched,
       CAST(sum(l * r) AS BIGINT) AS matched_pairs,
       CAST(coalesce(max(r) FILTER (WHERE l > 0), 0) AS BIGINT) AS max_matches
FROM (SELECT coalesce(a.n, 0) AS l, coalesce(b.n, 0) AS r
      FROM (SELECT store_id, product_id, date, count(*) AS n FROM store_product_daily GROUP BY ALL) a
      FULL JOIN (SELECT store_id, product_id, date, count(*) AS n FROM stock_levels GROUP BY ALL) b
      ON a.store_id IS NOT DISTINCT FROM b.store_id AND a.product_id IS NOT DISTINCT FROM b.product_id AND a.date IS NOT DISTINCT FROM b.date)
