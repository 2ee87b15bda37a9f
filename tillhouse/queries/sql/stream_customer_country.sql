-- Uses: staging_clean, ods_customers
SELECT
    customer_id,
    country_name,
    count(DISTINCT country) AS countries,
    count(*) AS clean_rows,
    min(invoice_ts) AS first_ts,
    max(invoice_ts) AS last_ts
FROM staging_clean
JOIN ods_customers USING (customer_id)
GROUP BY ALL
