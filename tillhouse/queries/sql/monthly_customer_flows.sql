-- Uses: dim_dates, sales
WITH active AS (
    SELECT DISTINCT customer_id, month_start, first_month FROM sales
), active_before AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, TRUE AS was_active
    FROM active
)
SELECT
    month_start,
    count(first_month) AS active_customers,
    count(*) FILTER (first_month = month_start) AS new_customers,
    count(first_month) FILTER (was_active) AS continuing_customers,
    count(*) FILTER (first_month < month_start AND was_active IS NULL) AS reactivated_customers,
    count(was_active) FILTER (first_month IS NULL) AS lapsed_customers
FROM (SELECT DISTINCT date_trunc('month', full_date)::DATE AS month_start FROM dim_dates)
LEFT JOIN (SELECT * FROM active FULL JOIN active_before USING (customer_id, month_start))
    USING (month_start)
GROUP BY month_start
