-- on loaded_tables
-- Expected result of po_status_mismatches on the loaded tables.
SELECT o.po_number, o.supplier_name, count(*) AS lines_outstanding, sum(l.quantity_ordered - l.quantity_received) AS units_outstanding
FROM orders o JOIN lines l USING (po_number) WHERE o.po_status = 'Fully Received' AND l.quantity_received < l.quantity_ordered
GROUP BY o.po_number, o.supplier_name
