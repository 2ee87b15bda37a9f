-- Uses: baskets
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY stock_code) AS invoices FROM baskets),
pairs AS (
    SELECT
        a.stock_code AS code_a, b.stock_code AS code_b, count(*) AS pair_invoices,
        a.invoices AS invoices_a, b.invoices AS invoices_b
    FROM counted a
    JOIN counted b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT
    *,
    pair_invoices / invoices_a AS confidence_a,
    pair_invoices / invoices_b AS confidence_b,
    pair_invoices * (SELECT count(DISTINCT invoice_no) FROM baskets) / (invoices_a * invoices_b)
        AS lift
FROM pairs
