-- Uses: sales, dim_customers
SELECT
    country_name,
    month_start,
    sum(revenue)::DECIMAL(24, 4) AS revenue,
    count(DISTINCT customer_id) AS active_customers,
    sum(revenue)::DOUBLE / active_customers AS arpu,
    count(DISTINCT customer_id) FILTER (first_month = month_start) AS new_customers,
    (active_customers - new_customers) / active_customers AS retention
FROM sales
JOIN dim_customers USING (customer_id)
GROUP BY country_name, month_start
