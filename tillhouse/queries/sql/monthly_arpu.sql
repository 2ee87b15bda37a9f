-- Uses: exported_monthly_metrics
SELECT year(month_start)::SMALLINT AS year, month(month_start)::SMALLINT AS month, arpu
FROM exported_monthly_metrics
