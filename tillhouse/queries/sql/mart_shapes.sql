-- Uses: dim_customers, dim_dates, dim_products, sales
SELECT 'd_customers' AS table_name, count(*) AS row_count, 5 AS column_count FROM dim_customers
UNION ALL SELECT 'd_dates', count(*), 9 FROM dim_dates
UNION ALL SELECT 'd_products', count(*), 5 FROM dim_products
UNION ALL SELECT 'f_transactions', count(*), 10 FROM sales
