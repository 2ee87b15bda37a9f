-- Uses: staging_clean, sales
WITH lines AS (
    SELECT
        date_trunc('month', invoice_ts)::DATE AS own_month,
        month_start AS invoice_month,
        quantity * unit_price AS amount,
        row_number() OVER (PARTITION BY invoice_no, stock_code, quantity, unit_price) AS copy_no
    FROM staging_clean
    LEFT JOIN (SELECT DISTINCT invoice_no, month_start FROM sales) USING (invoice_no)
), entries (month_start, kind, amount) AS (
    SELECT own_month, 'direct', amount FROM lines
    UNION ALL SELECT own_month, 'conflict', amount FROM lines WHERE invoice_month IS NULL
    UNION ALL SELECT own_month, 'shifted', -amount FROM lines WHERE invoice_month IS NOT NULL
    UNION ALL SELECT invoice_month, 'shifted', amount FROM lines
    UNION ALL SELECT invoice_month, 'merged', amount FROM lines WHERE copy_no > 1
    UNION ALL SELECT month_start, 'warehouse', revenue FROM sales
)
SELECT
    month_start,
    sum(if(kind = 'direct', amount, 0))::DECIMAL(24, 4) AS direct_revenue,
    sum(if(kind = 'conflict', amount, 0))::DECIMAL(24, 4) AS conflict_revenue,
    sum(if(kind = 'shifted', amount, 0))::DECIMAL(24, 4) AS shifted_revenue,
    sum(if(kind = 'merged', amount, 0))::DECIMAL(24, 4) AS merged_revenue,
    sum(if(kind = 'warehouse', amount, 0))::DECIMAL(24, 4) AS warehouse_revenue
FROM entries
WHERE month_start IS NOT NULL
GROUP BY ALL
