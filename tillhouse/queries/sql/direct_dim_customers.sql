-- Uses: staging_clean
SELECT
    customer_id,
    country AS country_name,
    min(invoice_ts)::DATE AS first_invoice_date,
    min(COLUMNS(['_loaded_at', '_source_file']))
FROM staging_clean
GROUP BY ALL
