SELECT
    _source_file, source_sheet,
    invoice, stock_code, description, quantity, invoice_date, price, customer_id, country,
    count(*) - 1 AS extra_copies
FROM invoice_raw
GROUP BY ALL
HAVING count(*) > 1
