-- Uses: judged_rows
SELECT * EXCLUDE (load_no, typed) FROM judged_rows WHERE reason IS NOT NULL
