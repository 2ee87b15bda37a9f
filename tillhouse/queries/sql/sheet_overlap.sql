-- Uses: valid_rows
WITH placed AS (SELECT DISTINCT * EXCLUDE (_loaded_at) FROM valid_rows WHERE load_no = 1)
SELECT
    a._source_file AS file_a, a.source_sheet AS sheet_a,
    b._source_file AS file_b, b.source_sheet AS sheet_b,
    count(*) AS shared_rows, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
FROM placed a
JOIN placed b USING (
    invoice_no, stock_code, product_description, quantity, invoice_ts, unit_price, customer_id,
    country
)
WHERE [a._source_file, a.source_sheet] < [b._source_file, b.source_sheet]
GROUP BY ALL
