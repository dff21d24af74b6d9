-- on loaded_tables
-- Expected result of open_purchase_orders on the loaded tables.
SELECT o.po_number, o.supplier_name, o.po_status, o.expected_delivery_date,
  sum(l.quantity_ordered) AS total_units_ordered, sum(l.quantity_received) AS total_units_received,
  sum(l.quantity_ordered) - sum(l.quantity_received) AS units_outstanding,
  sum((l.quantity_ordered - l.quantity_received) * l.unit_cost) AS outstanding_value
FROM orders o JOIN lines l USING (po_number) WHERE o.po_status IN ('Open', 'Partially Received')
GROUP BY o.po_number, o.supplier_name, o.po_status, o.expected_delivery_date
