-- All columns but the transaction id, whose order is open.
-- Uses: staging_clean, direct_dim_products
SELECT
    invoice_no, customer_id, product_id, strftime(invoice_ts, '%Y%m%d')::INTEGER AS date_id,
    quantity, unit_price, (quantity * unit_price)::DECIMAL(14, 4) AS revenue,
    _loaded_at, _source_file
FROM staging_clean
JOIN (SELECT stock_code, product_id FROM direct_dim_products) USING (stock_code)
