-- Uses: staging_clean
SELECT
    invoice_ts::DATE AS full_date,
    country,
    count(*) AS clean_rows,
    sum(quantity)::BIGINT AS units,
    sum(quantity * unit_price)::DECIMAL(24, 4) AS revenue
FROM staging_clean
GROUP BY ALL
