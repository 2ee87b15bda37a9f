-- Uses: sales
WITH measures AS (
    SELECT
        customer_id,
        ((SELECT max(full_date) FROM sales) - max(full_date))::INTEGER AS recency_days,
        count(DISTINCT invoice_no) AS invoices,
        sum(revenue)::DECIMAL(24, 4) AS revenue
    FROM sales
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY invoices) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS revenue_score
FROM measures
