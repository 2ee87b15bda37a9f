-- The distinct stock codes of each invoice.
-- Uses: sales
SELECT DISTINCT invoice_no, stock_code FROM sales
