-- The clean rows as they stand after the first load (loads = 1) and after both (loads = 2).
-- Uses: valid_rows
SELECT * EXCLUDE (origin), origin.source_sheet, origin._loaded_at, origin._source_file
FROM (
    SELECT
        * EXCLUDE (load_no, source_sheet, _loaded_at, _source_file),
        min(struct_pack(_loaded_at, _source_file, source_sheet)) AS origin
    FROM (SELECT unnest(generate_series(load_no, 2)) AS loads, * FROM valid_rows)
    GROUP BY ALL
)
