-- Uses: clean_by_load
SELECT
    * EXCLUDE (loads),
    1 = count(*) OVER (
        PARTITION BY
            invoice_no, stock_code, product_description, quantity, invoice_ts, unit_price,
            customer_id, country
    ) AS is_new
FROM clean_by_load
QUALIFY loads = 2
