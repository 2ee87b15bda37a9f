-- The rows and amounts of the ten warehouse tables, after the first load and after both.
-- Uses: clean_by_load, sales_by_load
WITH clean AS (
    SELECT
        loads,
        count(*) AS clean_rows,
        count(DISTINCT country) AS countries,
        count(DISTINCT customer_id) AS customers,
        count(DISTINCT stock_code) AS products
    FROM clean_by_load
    GROUP BY ALL
), sold AS (
    SELECT
        loads,
        count(*) AS lines,
        count(DISTINCT invoice_no) AS invoices,
        count(DISTINCT customer_id) AS buyers,
        max(full_date) - min(full_date) + 1 AS days,
        sum(revenue)::DECIMAL(24, 4) AS revenue
    FROM sales_by_load
    GROUP BY ALL
)
SELECT loads, table_name, coalesce(row_count, 0) AS row_count, amount
FROM (VALUES (1), (2)) states (loads)
LEFT JOIN clean USING (loads)
LEFT JOIN sold USING (loads),
LATERAL (
    VALUES
        ('staging.clean_rows', clean_rows, NULL),
        ('ods.countries', countries, NULL),
        ('ods.customers', customers, NULL),
        ('ods.products', products, NULL),
        ('ods.invoices', invoices, NULL),
        ('ods.invoice_lines', lines, revenue),
        ('marts.d_dates', days, NULL),
        ('marts.d_customers', buyers, NULL),
        ('marts.d_products', products, NULL),
        ('marts.f_transactions', lines, revenue)
) totals (table_name, row_count, amount)
