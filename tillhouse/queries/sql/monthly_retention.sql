-- Uses: exported_monthly_metrics
SELECT month_start, retention FROM exported_monthly_metrics
