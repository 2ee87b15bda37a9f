-- The facts without surrogate keys, after the first load and after both.
-- Uses: clean_by_load
WITH headers AS (
    SELECT loads, invoice_no, min(customer_id) AS customer_id, min(invoice_ts)::DATE AS full_date
    FROM clean_by_load
    GROUP BY ALL
    HAVING count(DISTINCT customer_id) = 1
)
SELECT
    *,
    date_trunc('month', full_date)::DATE AS month_start,
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
    (quantity * unit_price)::DECIMAL(14, 4) AS revenue
FROM (SELECT DISTINCT loads, invoice_no, stock_code, quantity, unit_price FROM clean_by_load)
JOIN headers USING (loads, invoice_no)
