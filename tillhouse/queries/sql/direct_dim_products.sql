-- Uses: staging_clean, ods_products
SELECT rank() OVER (ORDER BY last_sold, stock_code) AS product_id, * EXCLUDE (product_id, last_sold)
FROM ods_products
JOIN (SELECT stock_code, max(invoice_ts) AS last_sold FROM staging_clean GROUP BY ALL)
    USING (stock_code)
