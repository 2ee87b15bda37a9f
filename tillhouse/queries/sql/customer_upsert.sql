-- Uses: country_ranks_by_load, sales_by_load, dim_customers
WITH merged AS (
    SELECT customer_id, country AS country_name, min(full_date) AS first_invoice_date
    FROM country_ranks_by_load
    JOIN sales_by_load USING (loads, customer_id)
    WHERE loads = 2 AND country_rank = 1
    GROUP BY ALL
)
SELECT
    merged.*,
    CASE
        WHEN stored.customer_id IS NULL THEN 'inserted'
        WHEN stored.country_name <> merged.country_name THEN 'updated'
        WHEN stored.first_invoice_date <> merged.first_invoice_date THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged
LEFT JOIN dim_customers stored ON stored.customer_id = merged.customer_id
