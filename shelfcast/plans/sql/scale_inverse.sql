-- Min-max scaled weekly sales and the values restored from them.
WITH r AS (SELECT store, dept, date, CASE WHEN isnan(CAST(CAST(weekly_sales AS VARCHAR) AS DOUBLE)) THEN NULL ELSE weekly_sales END AS v FROM dept_weekly),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM r),
x AS (SELECT store, dept, date, CASE WHEN hi = lo THEN v - lo ELSE (v - lo) / (hi - lo) END AS scaled, lo, hi FROM r, s)
SELECT store, dept, date, scaled, CASE WHEN hi = lo THEN scaled + lo ELSE scaled * (hi - lo) + lo END AS restored
FROM x
