-- What would refuse a refresh from the first load, and from both.
-- Uses: judged_rows, clean_by_load
WITH disputed AS (
    SELECT loads, invoice_no FROM clean_by_load GROUP BY ALL HAVING count(DISTINCT customer_id) > 1
), counted AS (
    SELECT
        loads,
        (
            SELECT count(*)
            FROM judged_rows
            WHERE load_no <= loads AND reason IN ('fatal_cell', 'amount_too_large')
        ) AS bad_rows,
        (SELECT count(*) FROM disputed WHERE disputed.loads = states.loads) AS bad_invoices
    FROM (VALUES (1), (2)) states (loads)
)
SELECT *, bad_rows + bad_invoices = 0 AS published FROM counted
