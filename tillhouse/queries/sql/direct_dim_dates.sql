-- All columns but the load time, which is the time of the run.
-- Uses: staging_clean
WITH span AS (
    SELECT generate_series(min(invoice_ts)::DATE, max(invoice_ts)::DATE, INTERVAL 1 DAY) AS days
    FROM staging_clean
), parts AS (
    SELECT full_date, unnest(date_part(['year', 'quarter', 'month', 'day', 'week'], full_date))
    FROM (SELECT unnest(days)::DATE AS full_date FROM span)
)
SELECT
    strftime(full_date, '%Y%m%d')::INTEGER AS date_id,
    full_date,
    COLUMNS(* EXCLUDE (full_date))::SMALLINT,
    'calendar' AS _source_file
FROM parts
