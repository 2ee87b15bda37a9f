-- Uses: ods_invoice_lines, sales
SELECT
    invoice_line_id AS transaction_id, invoice_no, customer_id, product_id, date_id,
    quantity, unit_price, line_amount AS revenue, _loaded_at, _source_file
FROM ods_invoice_lines
JOIN (SELECT DISTINCT invoice_no, customer_id, date_id FROM sales) USING (invoice_no)
