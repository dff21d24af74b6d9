-- on loaded_tables
-- Expected result of inactive_supplier_orders on the loaded tables.
SELECT po_number, supplier_name, supplier_status, po_status, order_date FROM orders WHERE supplier_status <> 'Active'
