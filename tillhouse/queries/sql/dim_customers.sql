-- Uses: ods_customers, sales
SELECT customer_id, country_name, min(full_date) AS first_invoice_date, _loaded_at, _source_file
FROM ods_customers
JOIN sales USING (customer_id)
GROUP BY ALL
