-- All columns but the load time, which is the time of the run.
-- Uses: direct_dim_dates, sales
SELECT *
FROM direct_dim_dates
WHERE full_date BETWEEN (SELECT min(full_date) FROM sales) AND (SELECT max(full_date) FROM sales)
