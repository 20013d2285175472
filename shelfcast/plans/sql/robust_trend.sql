-- The median slope between any two known values of the last 30 rows of a series.
WITH numbered AS (
    SELECT store, dept, TRY_CAST(date AS DATE) AS date,
           CASE WHEN NOT isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN weekly_sales END AS weekly_sales,
           row_number() OVER (PARTITION BY store, dept ORDER BY date) AS n
    FROM (SELECT DISTINCT ON (store, dept, date) store, dept, date, weekly_sales FROM dept_weekly)
), slopes AS (
    SELECT r.store, r.dept, r.n, median((a.weekly_sales - b.weekly_sales) / (a.n - b.n)) AS slope
    FROM numbered r JOIN numbered a ON a.store = r.store AND a.dept = r.dept AND a.n BETWEEN r.n - 29 AND r.n
    JOIN numbered b ON b.store = r.store AND b.dept = r.dept AND b.n BETWEEN r.n - 29 AND a.n - 1
    GROUP BY ALL
)
SELECT store, dept, date, weekly_sales, slope AS robust_trend FROM numbered LEFT JOIN slopes USING (store, dept, n)
