-- Uses: staging_clean, customer_country_frequency, ods_countries
SELECT customer_id, country_id, country AS country_name, min(COLUMNS(['_loaded_at', '_source_file']))
FROM staging_clean
JOIN customer_country_frequency USING (customer_id, country)
JOIN (SELECT country_id, country_name AS country FROM ods_countries) USING (country)
WHERE country_rank = 1
GROUP BY ALL
