-- Uses: sales, dim_products
WITH monthly AS (
    SELECT
        month_start,
        stock_code,
        sum(quantity)::BIGINT AS units,
        sum(revenue)::DECIMAL(24, 4) AS revenue
    FROM sales
    GROUP BY ALL
)
SELECT
    month_start,
    rank() OVER (PARTITION BY month_start ORDER BY revenue DESC, stock_code)::INTEGER AS revenue_rank,
    stock_code, product_description, units, revenue,
    revenue::DOUBLE / sum(revenue) OVER (PARTITION BY month_start)::DOUBLE AS revenue_share
FROM monthly
JOIN dim_products USING (stock_code)
QUALIFY revenue_rank <= 10
