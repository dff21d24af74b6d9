-- Expected result of audit_checks, in DuckDB over the raw tables registered as views.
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
SELECT 'suppliers' AS table_name, 'chk_supplier_status' AS constraint_name, rk AS record_key FROM s_suppliers WHERE NOT coalesce(supplier_status IN ('Active', 'On Hold', 'Inactive'), true)
UNION ALL SELECT 'suppliers' AS table_name, 'chk_lead_time' AS constraint_name, rk AS record_key FROM s_suppliers WHERE NOT coalesce(lead_time_days >= 0, true)
UNION ALL SELECT 'products' AS table_name, 'chk_safety_stock' AS constraint_name, rk AS record_key FROM s_products WHERE NOT coalesce(safety_stock_level >= 0, true)
UNION ALL SELECT 'departments' AS table_name, 'chk_department_type' AS constraint_name, rk AS record_key FROM s_departments WHERE NOT coalesce(department_type IN ('Operations', 'Procurement', 'Inventory', 'Finance', 'IT', 'Executive', 'Support'), true)
UNION ALL SELECT 'employees' AS table_name, 'chk_employee_status' AS constraint_name, rk AS record_key FROM s_employees WHERE NOT coalesce(employee_status IN ('Active', 'On Leave', 'Inactive', 'Retired'), true)
UNION ALL SELECT 'purchase_orders' AS table_name, 'chk_po_status' AS constraint_name, rk AS record_key FROM s_purchase_orders WHERE NOT coalesce(po_status IN ('Open', 'Partially Received', 'Fully Received', 'Cancelled'), true)
UNION ALL SELECT 'purchase_orders' AS table_name, 'chk_delivery_date' AS constraint_name, rk AS record_key FROM s_purchase_orders WHERE NOT coalesce(expected_delivery_date >= order_date, true)
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'chk_quantity_ordered' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE NOT coalesce(quantity_ordered > 0, true)
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'chk_line_received' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE NOT coalesce(quantity_received >= 0, true)
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'chk_unit_cost' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE NOT coalesce(unit_cost >= 0, true)
UNION ALL SELECT 'purchase_order_lines' AS table_name, 'chk_received_vs_ordered' AS constraint_name, rk AS record_key FROM s_purchase_order_lines WHERE NOT coalesce(quantity_received <= quantity_ordered, true)
UNION ALL SELECT 'receiving_transactions' AS table_name, 'chk_gross' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE NOT coalesce(quantity_received > 0, true)
UNION ALL SELECT 'receiving_transactions' AS table_name, 'chk_outcome_sum' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE NOT coalesce(quantity_accepted + quantity_damaged + quantity_rejected = quantity_received, true)
UNION ALL SELECT 'receiving_transactions' AS table_name, 'chk_outcomes' AS constraint_name, rk AS record_key FROM s_receiving_transactions WHERE NOT coalesce(quantity_accepted >= 0 AND quantity_damaged >= 0 AND quantity_rejected >= 0, true)
UNION ALL SELECT 'inventory_balances' AS table_name, 'chk_on_hand' AS constraint_name, rk AS record_key FROM s_inventory_balances WHERE NOT coalesce(quantity_on_hand >= 0, true)
UNION ALL SELECT 'inventory_transactions' AS table_name, 'chk_transaction_type' AS constraint_name, rk AS record_key FROM s_inventory_transactions WHERE NOT coalesce(transaction_type IN ('OPENING_BALANCE', 'RECEIPT', 'ADJUSTMENT', 'SHIPMENT'), true)
