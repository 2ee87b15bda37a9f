-- Uses: table_totals_by_load, refusals_by_load, warehouse_refresh
SELECT
    loads AS attempt,
    table_name,
    outcome.published,
    if(outcome.published, built.row_count, earlier.row_count) AS row_count,
    bad_rows,
    bad_invoices
FROM table_totals_by_load built
JOIN refusals_by_load outcome USING (loads)
JOIN warehouse_refresh earlier USING (table_name)
