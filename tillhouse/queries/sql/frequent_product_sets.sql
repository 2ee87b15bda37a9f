-- Uses: baskets
WITH RECURSIVE totals AS (
    SELECT count(DISTINCT invoice_no) AS all_baskets FROM baskets
), found (invoice_no, stock_codes) AS (
    SELECT invoice_no, [stock_code] FROM baskets
    UNION ALL
    SELECT invoice_no, list_append(stock_codes, stock_code)
    FROM found
    JOIN baskets USING (invoice_no)
    WHERE stock_code > stock_codes[-1]
    QUALIFY count(*) OVER (PARTITION BY stock_codes, stock_code)
        >= (SELECT greatest(10, all_baskets / 200) FROM totals)
)
SELECT
    stock_codes,
    len(stock_codes)::INTEGER AS set_size,
    count(*) AS invoices,
    count(*) / (SELECT all_baskets FROM totals) AS support
FROM found
WHERE len(stock_codes) > 1
GROUP BY stock_codes
