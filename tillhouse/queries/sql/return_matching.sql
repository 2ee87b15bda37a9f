-- Uses: returned_rows, staging_clean
WITH returned AS (
    SELECT invoice_no, customer_id, stock_code, invoice_ts, -sum(quantity)::BIGINT AS returned_units
    FROM returned_rows
    GROUP BY ALL
), sold AS (
    SELECT customer_id, stock_code, invoice_ts AS sale_ts, min(invoice_no) AS sale_invoice_no
    FROM staging_clean
    GROUP BY ALL
)
SELECT r.*, sale_invoice_no, sale_ts, (invoice_ts::DATE - sale_ts::DATE)::INTEGER AS days_since_sale
FROM returned r
ASOF LEFT JOIN sold s
    ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND invoice_ts >= sale_ts
