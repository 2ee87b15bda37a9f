-- Uses: products_by_load, dim_products
SELECT
    rank() OVER (ORDER BY stored.product_id NULLS LAST, stock_code) AS product_id,
    stock_code,
    merged.product_description,
    CASE
        WHEN stored.product_id IS NULL THEN 'inserted'
        WHEN stored.product_description <> merged.product_description THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM products_by_load merged
LEFT JOIN dim_products stored USING (stock_code)
WHERE loads = 2
