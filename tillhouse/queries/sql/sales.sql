-- The facts of the first load without surrogate keys, with each customer's first month.
-- Uses: sales_by_load
SELECT * EXCLUDE (loads), min(month_start) OVER (PARTITION BY customer_id) AS first_month
FROM sales_by_load
WHERE loads = 1
