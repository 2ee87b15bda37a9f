WITH broken (table_name, rule_name, row_key) AS (
    SELECT 'legacy_invoices', 'invoice_ts_range', invoice_no
    FROM legacy_invoices WHERE year(invoice_ts) < 2000
    UNION ALL
    SELECT 'legacy_invoice_lines', 'quantity_positive', invoice_line_id::TEXT
    FROM legacy_invoice_lines WHERE quantity <= 0
    UNION ALL
    SELECT 'legacy_invoice_lines', 'unit_price_positive', invoice_line_id::TEXT
    FROM legacy_invoice_lines WHERE unit_price <= 0
    UNION ALL
    SELECT 'legacy_invoice_lines', 'line_amount_positive', invoice_line_id::TEXT
    FROM legacy_invoice_lines WHERE sign(quantity) * sign(unit_price) <= 0
)
SELECT *, count(*) AS bad_rows FROM broken GROUP BY ALL
