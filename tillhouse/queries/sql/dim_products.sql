-- Uses: ods_products
SELECT * FROM ods_products
