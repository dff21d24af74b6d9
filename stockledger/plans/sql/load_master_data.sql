-- on loaded_tables
-- Expected result of load_master_data on the loaded tables.
SELECT table_name, rows_read, rows_read - rows_distinct AS rows_repeated, rows_distinct - rows_written AS rows_rejected, rows_written FROM (
SELECT 'suppliers' AS table_name, (SELECT count(*) FROM supplier_seed) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_seed)) AS rows_distinct, (SELECT count(*) FROM suppliers) AS rows_written UNION ALL SELECT 'products' AS table_name, (SELECT count(*) FROM product_seed) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM product_seed)) AS rows_distinct, (SELECT count(*) FROM products) AS rows_written UNION ALL SELECT 'warehouses' AS table_name, (SELECT count(*) FROM warehouse_seed) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM warehouse_seed)) AS rows_distinct, (SELECT count(*) FROM warehouses) AS rows_written UNION ALL SELECT 'departments' AS table_name, (SELECT count(*) FROM department_seed) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM department_seed)) AS rows_distinct, (SELECT count(*) FROM departments) AS rows_written UNION ALL SELECT 'employees' AS table_name, (SELECT count(*) FROM employee_roster) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM employee_roster)) AS rows_distinct, (SELECT count(*) FROM employees) AS rows_written UNION ALL SELECT 'inventory_balances' AS table_name, (SELECT count(*) FROM opening_stock) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM opening_stock)) AS rows_distinct, (SELECT count(*) FROM master_balances) AS rows_written
)
