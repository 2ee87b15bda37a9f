-- Uses: judged_rows
SELECT
    _source_file,
    source_sheet,
    count(*) AS row_count,
    count(*) - count(
        DISTINCT [invoice, stock_code, description, quantity, invoice_date, price, customer_id, country]
    ) AS duplicates,
    count(*) - count(customer_id) AS missing_customer_id,
    count(*) - count(description) AS missing_description,
    min(typed.invoice_ts) AS date_min,
    max(typed.invoice_ts) AS date_max
FROM judged_rows
WHERE load_no = 1
GROUP BY ALL
