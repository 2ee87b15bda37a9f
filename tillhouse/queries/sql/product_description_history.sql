-- Uses: valid_rows
WITH sightings AS (
    SELECT stock_code, invoice_ts, min(product_description) AS product_description
    FROM valid_rows
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM sightings
    QUALIFY product_description IS DISTINCT FROM
        lag(product_description) OVER (PARTITION BY stock_code ORDER BY invoice_ts)
)
SELECT
    stock_code,
    row_number() OVER history::INTEGER AS version_no,
    product_description,
    invoice_ts AS valid_from,
    lead(invoice_ts) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY stock_code ORDER BY invoice_ts)
