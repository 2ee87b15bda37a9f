-- Uses: country_ranks_by_load
SELECT * EXCLUDE (loads) FROM country_ranks_by_load WHERE loads = 1
