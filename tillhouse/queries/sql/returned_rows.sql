-- The distinct returns of the first load.
-- Uses: judged_rows
SELECT DISTINCT typed.*
FROM judged_rows
WHERE load_no = 1
    AND reason = 'quantity_not_positive'
    AND typed.quantity BETWEEN -2147483647 AND -1
    AND typed.unit_price > 0
    AND year(typed.invoice_ts) >= 2000
    AND typed.quantity * CAST(typed.unit_price AS DECIMAL(24, 4)) > -10000000000
