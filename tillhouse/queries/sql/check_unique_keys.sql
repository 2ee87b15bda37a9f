WITH held (table_name, key_name, key_value) AS (
    SELECT 'legacy_countries', 'country_id', country_id::TEXT FROM legacy_countries
    UNION ALL SELECT 'legacy_countries', 'country_name', country_name FROM legacy_countries
    UNION ALL SELECT 'legacy_customers', 'customer_id', customer_id::TEXT FROM legacy_customers
    UNION ALL SELECT 'legacy_products', 'product_id', product_id::TEXT FROM legacy_products
    UNION ALL SELECT 'legacy_products', 'stock_code', stock_code FROM legacy_products
    UNION ALL SELECT 'legacy_invoices', 'invoice_no', invoice_no FROM legacy_invoices
    UNION ALL
    SELECT 'legacy_invoice_lines', 'invoice_line_id', invoice_line_id::TEXT FROM legacy_invoice_lines
    UNION ALL
    SELECT
        'legacy_invoice_lines',
        'line_key',
        invoice_no || '|' || product_id || '|' || quantity || '|' || unit_price
    FROM legacy_invoice_lines
)
SELECT *, count(*) AS row_count
FROM held
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
