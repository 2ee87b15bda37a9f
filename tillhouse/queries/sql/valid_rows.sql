-- The typed rows of both loads that pass every cleaning rule, copies included.
-- Uses: judged_rows
SELECT load_no, typed.*, source_sheet, _loaded_at, _source_file
FROM judged_rows
WHERE reason IS NULL
