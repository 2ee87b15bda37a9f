-- Uses: judged_rows
SELECT DISTINCT typed.* FROM judged_rows WHERE reason IS NULL
