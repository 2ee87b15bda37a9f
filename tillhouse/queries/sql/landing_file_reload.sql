WITH stored AS (
    SELECT _source_file, count(*) AS n, max(_loaded_at) AS latest FROM invoice_raw GROUP BY ALL
), sent AS (
    SELECT _source_file, count(*) AS n, max(_loaded_at) AS latest FROM invoice_raw_next GROUP BY ALL
)
SELECT
    _source_file,
    CASE WHEN sent.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'added' ELSE 'replaced' END
        AS action,
    coalesce(stored.n, 0) AS rows_before,
    coalesce(sent.n, stored.n) AS rows_after,
    coalesce(sent.latest, stored.latest) AS _loaded_at
FROM stored
FULL JOIN sent USING (_source_file)
