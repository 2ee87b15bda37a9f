-- Uses: table_totals_by_load, refusals_by_load
SELECT
    table_name,
    published,
    if(published, row_count, 0) AS row_count,
    if(published, amount, NULL) AS amount
FROM table_totals_by_load
JOIN refusals_by_load USING (loads)
WHERE loads = 1
