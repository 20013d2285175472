-- Raw weekly rows of store 1 and its smallest department, unchanged.
SELECT store, dept, date, weekly_sales, is_holiday
FROM dept_weekly
WHERE store = 1 AND dept = (SELECT min(dept) FROM dept_weekly WHERE store = 1)
