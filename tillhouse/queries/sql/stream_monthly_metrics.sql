-- Uses: exported_monthly_metrics
SELECT * EXCLUDE (active_customers) FROM exported_monthly_metrics
