-- Uses: sales_by_load, product_upsert, fact_transactions
WITH stored AS (
    SELECT transaction_id AS stored_id, invoice_no, product_id, quantity, unit_price,
        date_id AS stored_date_id
    FROM fact_transactions
)
SELECT
    coalesce(
        stored_id,
        (SELECT coalesce(max(stored_id), 0) FROM stored)
            + rank() OVER (PARTITION BY stored_id ORDER BY invoice_no, product_id, quantity, unit_price)
    ) AS transaction_id,
    invoice_no, customer_id, product_id, date_id, quantity, unit_price, revenue,
    CASE
        WHEN stored_id IS NULL THEN 'inserted'
        WHEN stored_date_id <> date_id THEN 'redated'
        ELSE 'unchanged'
    END AS action
FROM sales_by_load
JOIN (SELECT stock_code, product_id FROM product_upsert) USING (stock_code)
LEFT JOIN stored USING (invoice_no, product_id, quantity, unit_price)
WHERE loads = 2
