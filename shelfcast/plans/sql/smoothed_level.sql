WITH RECURSIVE numbered AS (
    SELECT store, dept, TRY_CAST(date AS DATE) AS date,
           CASE WHEN NOT isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN weekly_sales END AS weekly_sales,
           row_number() OVER (PARTITION BY store, dept ORDER BY date) AS n
    FROM (SELECT DISTINCT ON (store, dept, date) store, dept, date, weekly_sales FROM dept_weekly)
), smoothed AS (
    SELECT *, weekly_sales AS level, CASE WHEN weekly_sales IS NOT NULL THEN 0.0::DOUBLE END AS trend
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT store, dept, date, weekly_sales, n, level,
           CASE WHEN last_level IS NULL THEN CASE WHEN weekly_sales IS NOT NULL THEN 0.0::DOUBLE END
                WHEN weekly_sales IS NULL THEN last_trend
                ELSE 0.1::DOUBLE * (level - last_level) + 0.9::DOUBLE * last_trend END
    FROM (
        SELECT b.*, a.level AS last_level, a.trend AS last_trend,
               CASE WHEN a.level IS NULL THEN b.weekly_sales
                    WHEN b.weekly_sales IS NULL THEN a.level + a.trend
                    ELSE 0.3::DOUBLE * b.weekly_sales + 0.7::DOUBLE * (a.level + a.trend) END AS level
        FROM smoothed a JOIN numbered b ON b.store = a.store AND b.dept = a.dept AND b.n = a.n + 1
    )
)
SELECT store, dept, date, weekly_sales, level, trend FROM smoothed
