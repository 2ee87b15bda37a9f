-- Uses: judged_rows
SELECT
    typed.*, source_sheet, _loaded_at, _source_file,
    reason IS NOT DISTINCT FROM 'fatal_cell' AS fatal
FROM judged_rows
WHERE load_no = 2
