WITH filled AS (
    SELECT 'legacy_countries' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM legacy_countries
    UNION ALL BY NAME
    SELECT 'legacy_customers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM legacy_customers
    UNION ALL BY NAME
    SELECT 'legacy_products' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM legacy_products
    UNION ALL BY NAME
    SELECT 'legacy_invoices' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM legacy_invoices
    UNION ALL BY NAME
    SELECT 'legacy_invoice_lines' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM legacy_invoice_lines
)
SELECT table_name, column_name, row_count, row_count - n AS null_count, n = row_count AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE n)
