-- Uses: sales
WITH periods AS (
    SELECT
        invoice_no, customer_id, revenue,
        strftime(full_date, '%G-W%V') AS week,
        strftime(full_date, '%Y-%m') AS month,
        year(full_date) || '-Q' || quarter(full_date) AS quarter,
        strftime(full_date, '%Y') AS year,
        'all' AS total
    FROM sales
)
SELECT
    grain,
    period_name,
    sum(revenue)::DECIMAL(24, 4) AS revenue,
    count(DISTINCT invoice_no) AS invoices,
    count(DISTINCT customer_id) AS active_customers,
    sum(revenue)::DOUBLE / active_customers AS arpu
FROM (UNPIVOT periods ON week, month, quarter, year, total INTO NAME grain VALUE period_name)
GROUP BY grain, period_name
