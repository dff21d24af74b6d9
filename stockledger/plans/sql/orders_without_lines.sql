-- on loaded_tables
-- Expected result of orders_without_lines on the loaded tables.
SELECT po_number, supplier_name, po_status, order_date FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM lines l WHERE l.po_number = o.po_number)
