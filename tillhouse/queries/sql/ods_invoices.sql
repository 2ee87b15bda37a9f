-- Uses: staging_clean
SELECT
    invoice_no,
    min(customer_id) AS customer_id,
    min(COLUMNS(['invoice_ts', '_loaded_at', '_source_file']))
FROM staging_clean
GROUP BY ALL
HAVING count(DISTINCT customer_id) = 1
