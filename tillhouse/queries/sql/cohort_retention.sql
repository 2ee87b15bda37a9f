-- Uses: sales
SELECT
    first_month AS cohort_month,
    date_diff('month', first_month, month_start)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    sum(revenue)::DECIMAL(24, 4) AS revenue,
    active_customers / cohort_size AS retention
FROM sales
JOIN (SELECT first_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL)
    USING (first_month)
GROUP BY first_month, month_start, cohort_size
