-- Samples of 30 inputs and 7 targets of weekly sales read down the whole table ordered by store, dept, date.
WITH w AS (SELECT DISTINCT store, dept, CAST(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS weekly_sales FROM dept_weekly),
s AS (
    SELECT CAST(row_number() OVER o - 1 AS BIGINT) AS sample_index,
           list(weekly_sales) OVER (o ROWS BETWEEN CURRENT ROW AND 36 FOLLOWING) AS vals
    FROM w WINDOW o AS (ORDER BY store, dept, date)
)
SELECT sample_index, CAST(list_slice(vals, 1, 30) AS DOUBLE[]) AS x, CAST(list_slice(vals, 31, 37) AS DOUBLE[]) AS y
FROM s WHERE len(vals) = 37
