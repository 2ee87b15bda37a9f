SELECT
    customer_id,
    country_name,
    min(invoice_ts)::DATE AS first_invoice_date,
    min(COLUMNS(['_loaded_at', '_source_file']))
FROM legacy_customers
JOIN (SELECT country_id, country_name FROM legacy_countries) USING (country_id)
JOIN (SELECT customer_id, invoice_ts FROM legacy_invoices) USING (customer_id)
WHERE country_name IS NOT NULL AND year(invoice_ts) >= 2000
GROUP BY ALL
