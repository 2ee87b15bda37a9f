-- Uses: clean_by_load
SELECT
    invoice_no,
    customer_id,
    min(invoice_ts) AS invoice_ts,
    count(*) AS clean_rows,
    sum(quantity * unit_price)::DECIMAL(24, 4) AS amount,
    count(*) OVER (PARTITION BY invoice_no) AS customers
FROM clean_by_load
WHERE loads = 2
GROUP BY invoice_no, customer_id
QUALIFY customers > 1
