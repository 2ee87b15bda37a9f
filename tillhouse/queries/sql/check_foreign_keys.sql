WITH orphans (table_name, column_name, key_value) AS (
    SELECT 'legacy_customers', 'country_id', country_id::TEXT
    FROM legacy_customers ANTI JOIN legacy_countries USING (country_id)
    UNION ALL
    SELECT 'legacy_invoices', 'customer_id', customer_id::TEXT
    FROM legacy_invoices ANTI JOIN legacy_customers USING (customer_id)
    UNION ALL
    SELECT 'legacy_invoice_lines', 'invoice_no', invoice_no
    FROM legacy_invoice_lines ANTI JOIN legacy_invoices USING (invoice_no)
    UNION ALL
    SELECT 'legacy_invoice_lines', 'product_id', product_id::TEXT
    FROM legacy_invoice_lines ANTI JOIN legacy_products USING (product_id)
)
SELECT *, count(*) AS orphan_rows FROM orphans WHERE key_value IS NOT NULL GROUP BY ALL
