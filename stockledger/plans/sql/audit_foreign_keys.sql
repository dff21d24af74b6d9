-- Expected result of audit_foreign_keys, in DuckDB over the raw tables registered as views.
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
SELECT 'inventory_balances' AS table_name, 'fk:warehouse_id' AS constraint_name, rk AS record_key FROM s_inventory_balances WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_seed WHERE warehouse_code IS NOT NULL)
UNION ALL SELECT 'inventory_balances', 'fk:product_id', rk FROM s_inventory_balances WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_seed WHERE sku IS NOT NULL)
UNION ALL SELECT 'purchase_orders', 'fk:supplier_id', rk FROM s_purchase_orders WHERE supplier_name IS NOT NULL AND supplier_name NOT IN (SELECT supplier_name FROM supplier_seed WHERE supplier_name IS NOT NULL)
UNION ALL SELECT 'purchase_order_lines', 'fk:po_id', rk FROM s_purchase_order_lines WHERE po_number IS NOT NULL AND po_number NOT IN (SELECT po_number FROM po_headers WHERE po_number IS NOT NULL)
UNION ALL SELECT 'purchase_order_lines', 'fk:product_id', rk FROM s_purchase_order_lines WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_seed WHERE sku IS NOT NULL)
UNION ALL SELECT 'receiving_transactions', 'fk:po_line_id', rk FROM s_receiving_transactions r WHERE po_line_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM po_lines l WHERE l.po_number = r.po_number AND l.sku = r.sku)
UNION ALL SELECT 'receiving_transactions', 'fk:warehouse_id', rk FROM s_receiving_transactions WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_seed WHERE warehouse_code IS NOT NULL)
UNION ALL SELECT 'employees', 'fk:department_id', rk FROM s_employees WHERE department_name IS NOT NULL AND department_name NOT IN (SELECT department_name FROM department_seed WHERE department_name IS NOT NULL)
UNION ALL SELECT 'employees', 'fk:warehouse_id', rk FROM s_employees WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_seed WHERE warehouse_code IS NOT NULL)
UNION ALL SELECT 'inventory_transactions', 'fk:warehouse_id', rk FROM s_inventory_transactions WHERE warehouse_code IS NOT NULL AND warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_seed WHERE warehouse_code IS NOT NULL)
UNION ALL SELECT 'inventory_transactions', 'fk:product_id', rk FROM s_inventory_transactions WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM product_seed WHERE sku IS NOT NULL)
