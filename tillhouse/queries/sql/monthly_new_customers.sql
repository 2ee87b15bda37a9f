-- Uses: exported_monthly_metrics
SELECT year(month_start)::INTEGER AS year, month(month_start)::INTEGER AS month, new_customers
FROM exported_monthly_metrics
WHERE new_customers > 0
