-- on loaded_tables
-- Expected result of safety_stock_violations on the loaded tables.
SELECT sku, product_name, count(*) AS warehouses_below FROM inv
WHERE quantity_on_hand < safety_stock_level GROUP BY sku, product_name
