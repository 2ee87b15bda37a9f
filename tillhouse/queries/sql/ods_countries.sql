-- Uses: staging_clean
SELECT rank() OVER (ORDER BY country_name) AS country_id, *
FROM (
    SELECT country AS country_name, min(COLUMNS(['_loaded_at', '_source_file']))
    FROM staging_clean
    GROUP BY ALL
)
