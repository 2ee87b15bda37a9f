-- Uses: clean_by_load
SELECT * EXCLUDE (loads) FROM clean_by_load WHERE loads = 1
