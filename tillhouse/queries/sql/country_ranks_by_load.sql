-- Each customer's countries, ranked, after the first load and after both.
-- Uses: clean_by_load
SELECT
    *,
    rank() OVER (
        PARTITION BY loads, customer_id ORDER BY row_count DESC, last_invoice_ts DESC, country
    )::INTEGER AS country_rank
FROM (
    SELECT loads, customer_id, country, count(*) AS row_count, max(invoice_ts) AS last_invoice_ts
    FROM clean_by_load
    GROUP BY ALL
)
