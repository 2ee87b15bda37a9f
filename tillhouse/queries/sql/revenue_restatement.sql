-- Uses: sales_by_load
SELECT
    month_start,
    sum(if(loads = 1, revenue, 0))::DECIMAL(24, 4) AS revenue_before,
    sum(if(loads = 2, revenue, 0))::DECIMAL(24, 4) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(24, 4) AS revenue_change,
    count(DISTINCT customer_id) FILTER (loads = 1) AS customers_before,
    count(DISTINCT customer_id) FILTER (loads = 2) AS customers_after,
    CASE
        WHEN customers_before = 0 THEN 'new'
        WHEN revenue_change <> 0 OR customers_before <> customers_after THEN 'restated'
        ELSE 'unchanged'
    END AS status
FROM sales_by_load
GROUP BY month_start
