-- Uses: judged_rows, staging_clean
WITH outcomes AS (
    SELECT _source_file, coalesce(reason, 'valid') AS outcome FROM judged_rows WHERE load_no = 1
)
SELECT
    _source_file,
    count(*) AS raw_rows,
    count(*) FILTER (outcome NOT IN ('fatal_cell', 'missing_field', 'bad_number')) AS complete_rows,
    count(*) FILTER (outcome IN ('before_2000', 'amount_too_large', 'valid')) AS positive_rows,
    count(*) FILTER (outcome = 'valid') AS valid_rows,
    (SELECT count(*) FROM staging_clean s WHERE s._source_file = o._source_file) AS clean_rows
FROM outcomes o
GROUP BY _source_file
