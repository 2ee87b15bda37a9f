-- Uses: staging_clean, ods_products
SELECT rank() OVER (ORDER BY invoice_no, product_id, quantity, unit_price) AS invoice_line_id, *
FROM (
    SELECT
        invoice_no, product_id, quantity, unit_price,
        (quantity * unit_price)::DECIMAL(14, 4) AS line_amount,
        min(COLUMNS(['_loaded_at', '_source_file']))
    FROM staging_clean
    JOIN (SELECT stock_code, product_id FROM ods_products) USING (stock_code)
    GROUP BY ALL
)
