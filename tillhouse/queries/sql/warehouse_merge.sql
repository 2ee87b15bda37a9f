-- Uses: table_totals_by_load
SELECT table_name, row_count, amount FROM table_totals_by_load WHERE loads = 2
