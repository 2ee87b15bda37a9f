-- Uses: fact_transactions
SELECT *
FROM fact_transactions
ORDER BY date_id, invoice_no, product_id, quantity, unit_price
LIMIT 5
