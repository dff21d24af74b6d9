-- Expected result of conform_to_schema, in DuckDB over the raw tables registered as views.
SELECT 'suppliers' AS table_name, count(*) AS row_count FROM supplier_seed UNION ALL SELECT 'products' AS table_name, count(*) AS row_count FROM product_seed UNION ALL SELECT 'warehouses' AS table_name, count(*) AS row_count FROM warehouse_seed UNION ALL SELECT 'departments' AS table_name, count(*) AS row_count FROM department_seed UNION ALL SELECT 'employees' AS table_name, count(*) AS row_count FROM employee_roster UNION ALL SELECT 'inventory_balances' AS table_name, count(*) AS row_count FROM opening_stock UNION ALL SELECT 'purchase_orders' AS table_name, count(*) AS row_count FROM po_headers UNION ALL SELECT 'purchase_order_lines' AS table_name, count(*) AS row_count FROM po_lines UNION ALL SELECT 'receiving_transactions' AS table_name, count(*) AS row_count FROM receipt_events UNION ALL SELECT 'inventory_transactions' AS table_name, count(*) AS row_count FROM stock_movements
