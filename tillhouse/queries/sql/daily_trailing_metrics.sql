-- Uses: dim_dates, sales
SELECT
    d.full_date,
    sum(if(s.full_date = d.full_date, s.revenue, 0))::DECIMAL(24, 4) AS revenue,
    count(DISTINCT customer_id) FILTER (s.full_date = d.full_date) AS active_customers,
    coalesce(sum(s.revenue), 0)::DECIMAL(24, 4) AS revenue_30d,
    count(DISTINCT customer_id) AS active_customers_30d,
    revenue_30d::DOUBLE / nullif(active_customers_30d, 0) AS arpu_30d
FROM dim_dates d
LEFT JOIN sales s ON s.full_date BETWEEN d.full_date - 29 AND d.full_date
GROUP BY d.full_date
