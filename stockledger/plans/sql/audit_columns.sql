-- Expected result of audit_columns, in DuckDB over the raw tables registered as views.
WITH s_suppliers AS (SELECT supplier_name, contact_email, coalesce(lead_time_days, 7) AS lead_time_days, coalesce(supplier_status, 'Active') AS supplier_status, coalesce(supplier_name, '') AS rk FROM supplier_seed),
s_products AS (SELECT sku, product_name, category, coalesce(unit_of_measure, 'EA') AS unit_of_measure, coalesce(safety_stock_level, 0) AS safety_stock_level, coalesce(sku, '') AS rk FROM product_seed),
s_warehouses AS (SELECT warehouse_code, warehouse_name, location_city, coalesce(warehouse_code, '') AS rk FROM warehouse_seed),
s_departments AS (SELECT department_name, department_type, coalesce(department_status, 'Active') AS department_status, coalesce(department_name, '') AS rk FROM department_seed),
s_employees AS (SELECT employee_number, first_name, last_name, job_title, department_name AS department_id, warehouse_code AS warehouse_id, coalesce(employee_status, 'Active') AS employee_status, coalesce(employee_number, '') AS rk, department_name, warehouse_code FROM employee_roster),
s_inventory_balances AS (SELECT warehouse_code AS warehouse_id, sku AS product_id, coalesce(quantity_on_hand, 0) AS quantity_on_hand, bin_location, coalesce(warehouse_code, '') || ':' || coalesce(sku, '') AS rk, warehouse_code, sku FROM opening_stock),
s_purchase_orders AS (SELECT po_number, supplier_name AS supplier_id, (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) AS order_date, (CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END) AS expected_delivery_date, po_status, coalesce(po_number, '') AS rk, supplier_name FROM po_headers),
s_purchase_order_lines AS (SELECT po_number AS po_id, sku AS product_id, (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_ordered, (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_received, (CASE WHEN regexp_full_match(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(10,2)) END) AS unit_cost, coalesce(po_number, '') || ':' || coalesce(sku, '') AS rk, po_number, sku FROM po_lines),
s_receiving_transactions AS (SELECT CASE WHEN po_number IS NOT NULL AND sku IS NOT NULL THEN po_number || ':' || sku END AS po_line_id, warehouse_code AS warehouse_id, (CASE WHEN regexp_full_match(regexp_replace(event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS event_number, (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_received, (CASE WHEN regexp_full_match(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_accepted, (CASE WHEN regexp_full_match(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_damaged, (CASE WHEN regexp_full_match(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_rejected, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS rk, po_number, sku, warehouse_code FROM receipt_events),
s_inventory_transactions AS (SELECT warehouse_code AS warehouse_id, sku AS product_id, transaction_type, quantity_delta, notes, CAST(movement_id AS VARCHAR) AS rk, warehouse_code, sku FROM stock_movements)
SELECT 'suppliers' AS table_name, 'not_null:supplier_name' AS constraint_name, rk AS record_key FROM s_suppliers WHERE supplier_name IS NULL
UNION ALL SELECT 'suppliers', 'max_length:supplier_name', rk FROM s_suppliers WHERE length(supplier_name) > 150
UNION ALL SELECT 'suppliers', 'max_length:contact_email', rk FROM s_suppliers WHERE length(contact_email) > 100
UNION ALL SELECT 'suppliers', 'max_length:supplier_status', rk FROM s_suppliers WHERE length(supplier_status) > 20
UNION ALL SELECT 'products' AS table_name, 'not_null:sku' AS constraint_name, rk AS record_key FROM s_products WHERE sku IS NULL
UNION ALL SELECT 'products' AS table_name, 'not_null:product_name' AS constraint_name, rk AS record_key FROM s_products WHERE product_name IS NULL
UNION ALL SELECT 'products', 'max_length:sku', rk FROM s_products WHERE length(sku) > 50
UNION ALL SELECT 'products', 'max_length:product_name', rk FROM s_products WHERE length(product_name) > 150
UNION ALL SELECT 'products', 'max_length:category', rk FROM s_products WHERE length(category) > 50
UNION ALL SELECT 'products', 'max_length:unit_of_measure', rk FROM s_products WHERE length(unit_of_measure) > 10
UNION ALL SELECT 'warehouses' AS table_name, 'not_null:warehouse_code' AS constraint_name, rk AS record_key FROM s_warehouses WHERE warehouse_code IS NULL
UNION ALL SELECT 'warehouses' AS table_name, 'not_null:warehouse_name' AS constraint_name, rk AS record_key FROM s_warehouses WHERE warehouse_name IS NULL
UNION ALL SELECT 'warehouses' AS table_name, 'not_null:location_city' AS constraint_name, rk AS record_key FROM s_warehouses WHERE location_city IS NULL
UNION ALL SELECT 'warehouses', 'max_length:warehouse_code', rk FROM s_warehouses WHERE length(warehouse_code) > 10
UNION ALL SELECT 'warehouses', 'max_length:warehouse_name', rk FROM s_warehouses WHERE length(warehouse_name) > 100
UNION ALL SELECT 'warehouses', 'max_length:location_city', rk FROM s_warehouses WHERE length(location_city) > 100
UNION ALL SELECT 'departments' AS table_name, 'not_null:department_name' AS constraint_name, rk AS record_key FROM s_departments WHERE department_name IS NULL
UNION ALL SELECT 'departments', 'max_length:department_name', rk FROM s_departments WHERE length(department_name) > 100
UNION ALL SELECT 'departments', 'max_length:department_type', rk FROM s_departments WHERE length(department_type) > 50
UNION ALL SELECT 'departments', 'max_length:department_status', rk FROM s_departments WHERE length(department_status) > 20
UNION ALL SELECT 'employees' AS table_name, 'not_null:employee_number' AS constraint_name, rk AS record_key FROM s_employees WHERE employee_number IS NULL
UNION ALL SELECT 'employees' AS table_name, 'not_null:first_name' AS constraint_name, rk AS record_key FROM s_employees WHERE first_name IS NULL
UNION ALL SELECT 'employees' AS table_name, 'not_null:last_name' AS constraint_name, rk AS record_key FROM s_employees WHERE last_name IS NULL
UNION ALL SELECT 'employees' AS table_name, 'not_null:job_title' AS constraint_name, rk AS record_key FROM s_employees WHERE job_title IS NULL
UNION ALL SELECT 'employees' AS table_name, 'not_null:department_id' AS constraint_name, rk AS record_key FROM s_employees WHERE department_id IS NULL
UNION ALL SELECT 'employees', 'max_length:employee_number', rk FROM s_employees WHERE length(employee_number) > 25
UNION ALL SELECT 'employees', 'max_length:first_name', rk FROM s_employees WHERE length(first_name) > 75
UNION ALL SELECT 'employees', 'max_length:last_name', rk FROM s_employees WHERE length(last_name) > 75
UNION ALL SELECT 'employees', 'max_length:job_title', rk FROM s_employees WHERE length(job_title) > 100
UNION ALL SELECT 'employees', 'max_length:employee_status', rk FROM s_employees WHERE length(employee_status) > 20
UNION ALL SELECT 'inventory_balances', 'max_length:bin_location', rk FROM s_inventory_balances WHERE length(bin_location) > 20
UNION ALL SELECT 'purchase_orders' AS table_name, 'not_null:po_number' AS constraint_name, rk AS record_key FROM s_purchase_orders WHERE po_number IS NULL
UNION ALL SELECT 'purchase_orders' AS table_name, 'not_null:supplier_id' AS constraint_name, rk AS record_key FROM s_purchase_orders WHERE supplier_id IS NULL
UNION ALL SELECT 'purchase_orders' AS table_name, 'not_null:order_date' AS constraint_name, rk AS record_key FROM s_purchase_orders WHERE order_date IS NULL
UNION ALL SELECT 'purchase_orders', 'max_length:po_number', rk FROM s_purchase_orders WHERE length(po_number) > 50
UNION ALL SELECT 'purchase_orders', 'max_length:po_status', rk FROM s_purchase_orders WHERE length(po_status) > 20
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'not_null:po_id' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE po_id IS NULL
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'not_null:product_id' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE product_id IS NULL
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'not_null:quantity_ordered' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE quantity_ordered IS NULL
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'not_null:quantity_received' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE quantity_received IS NULL
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'not_null:unit_cost' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE unit_cost IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:po_line_id' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE po_line_id IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:warehouse_id' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE warehouse_id IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:event_number' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE event_number IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:quantity_received' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE quantity_received IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:quantity_accepted' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE quantity_accepted IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:quantity_damaged' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE quantity_damaged IS NULL
UNION ALL SELECT 'receiving_transactions' AS table_name, 'not_null:quantity_rejected' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE quantity_rejected IS NULL
UNION ALL SELECT 'inventory_transactions' AS table_name, 'not_null:warehouse_id' AS constraint_name, rk AS record_key FROM s_inventory_transactions WHERE warehouse_id IS NULL
UNION ALL SELECT 'inventory_transactions' AS table_name, 'not_null:product_id' AS constraint_name, rk AS record_key FROM s_inventory_transactions WHERE product_id IS NULL
UNION ALL SELECT 'inventory_transactions' AS table_name, 'not_null:transaction_type' AS constraint_name, rk AS record_key FROM s_inventory_transactions WHERE transaction_type IS NULL
UNION ALL SELECT 'inventory_transactions' AS table_name, 'not_null:quantity_delta' AS constraint_name, rk AS record_key FROM s_inventory_transactions WHERE quantity_delta IS NULL
UNION ALL SELECT 'inventory_transactions', 'max_length:transaction_type', rk FROM s_inventory_transactions WHERE length(transaction_type) > 20
UNION ALL SELECT 'inventory_transactions', 'max_length:notes', rk FROM s_inventory_transactions WHERE length(notes) > 255
