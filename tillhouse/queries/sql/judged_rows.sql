-- The rows of both loads with their typed values, and the first reason to reject each, if any.
WITH landed AS (
    SELECT 1 AS load_no, * FROM invoice_raw
    UNION ALL
    SELECT 2 AS load_no, * FROM invoice_raw_next
), notation AS (
    SELECT
        *,
        regexp_extract(quantity, '^ *(-?[0-9]+) *$', 1) AS quantity_text,
        regexp_extract(price, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS price_text,
        regexp_extract(customer_id, '^ *([0-9]+)(\.0)? *$', 1) AS customer_text,
        regexp_extract(
            invoice_date,
            '^ *(\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?) *$',
            1
        ) AS time_text
    FROM landed
), parsed AS (
    SELECT
        *,
        {
            'invoice_no': nullif(trim(invoice, ' '), ''),
            'stock_code': nullif(trim(stock_code, ' '), ''),
            'product_description': nullif(trim(description, ' '), ''),
            'quantity': try_cast(quantity_text AS INTEGER),
            'invoice_ts': try_cast(if(time_text LIKE '0000%', NULL, time_text) AS TIMESTAMP),
            'unit_price': try_cast(try_cast(price_text AS DECIMAL(38, 4)) AS DECIMAL(12, 4)),
            'customer_id': try_cast(customer_text AS BIGINT),
            'country': nullif(trim(country, ' '), '')
        } AS typed
    FROM notation
)
SELECT
    * EXCLUDE (quantity_text, price_text, customer_text, time_text),
    CASE
        WHEN (quantity_text <> '' AND typed.quantity IS NULL)
            OR (price_text <> '' AND typed.unit_price IS NULL)
            OR (customer_text <> '' AND typed.customer_id IS NULL)
            OR (trim(invoice_date, ' ') <> '' AND typed.invoice_ts IS NULL)
            THEN 'fatal_cell'
        WHEN (
            '' NOT IN (
                trim(invoice, ' '), trim(stock_code, ' '), trim(description, ' '),
                trim(quantity, ' '), trim(invoice_date, ' '), trim(price, ' '),
                trim(customer_id, ' '), trim(country, ' ')
            )
        ) IS NOT TRUE THEN 'missing_field'
        WHEN '' IN (quantity_text, price_text, customer_text) THEN 'bad_number'
        WHEN typed.quantity <= 0 THEN 'quantity_not_positive'
        WHEN typed.unit_price <= 0 THEN 'price_not_positive'
        WHEN year(typed.invoice_ts) < 2000 THEN 'before_2000'
        WHEN typed.quantity * CAST(typed.unit_price AS DECIMAL(24, 4)) >= 10000000000
            THEN 'amount_too_large'
    END AS reason
FROM parsed
