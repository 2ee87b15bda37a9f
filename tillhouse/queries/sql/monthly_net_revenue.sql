-- Uses: sales, returned_rows
WITH entries (month_start, sold, returned) AS (
    SELECT month_start, revenue, 0 FROM sales
    UNION ALL
    SELECT date_trunc('month', invoice_ts)::DATE, 0, -quantity * unit_price FROM returned_rows
)
SELECT
    month_start,
    sum(sold)::DECIMAL(24, 4) AS revenue,
    sum(returned)::DECIMAL(24, 4) AS returned_amount,
    (revenue - returned_amount)::DECIMAL(24, 4) AS net_revenue,
    returned_amount::DOUBLE / nullif(revenue, 0)::DOUBLE AS return_rate
FROM entries
GROUP BY month_start
