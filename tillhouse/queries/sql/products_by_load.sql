-- The latest sale of each stock code, after the first load and after both.
-- Uses: clean_by_load
SELECT loads, stock_code, product_description, _loaded_at, _source_file
FROM clean_by_load
QUALIFY 1 = row_number() OVER (
    PARTITION BY loads, stock_code
    ORDER BY invoice_ts DESC, product_description, _loaded_at, _source_file
)
