-- Uses: products_by_load
SELECT rank() OVER (ORDER BY stock_code) AS product_id, * EXCLUDE (loads)
FROM products_by_load
WHERE loads = 1
