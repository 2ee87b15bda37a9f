WITH headers AS (
    SELECT invoice_no, customer_id, invoice_ts
    FROM (SELECT DISTINCT * FROM legacy_invoices)
    QUALIFY count(*) OVER (PARTITION BY invoice_no) = 1
)
SELECT DISTINCT
    invoice_line_id AS transaction_id, invoice_no, customer_id, product_id,
    strftime(invoice_ts, '%Y%m%d')::INTEGER AS date_id, quantity, unit_price,
    (quantity * unit_price)::DECIMAL(14, 4) AS revenue, _loaded_at, _source_file
FROM legacy_invoice_lines
JOIN headers USING (invoice_no)
SEMI JOIN legacy_products USING (product_id)
SEMI JOIN legacy_customers USING (customer_id)
WHERE quantity > 0
    AND unit_price > 0
    AND quantity * CAST(unit_price AS DECIMAL(24, 4)) < 10000000000
    AND year(invoice_ts) >= 2000
