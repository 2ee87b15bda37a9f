-- Uses: sales
SELECT customer_id, month_start, sum(revenue)::DECIMAL(24, 4) AS revenue, first_month
FROM sales
GROUP BY ALL
