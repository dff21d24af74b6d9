-- on loaded_tables
-- Expected result of cancelled_po_receipts on the loaded tables.
SELECT r.po_number, r.sku, r.event_number, r.warehouse_code, r.quantity_accepted AS quantity_delta
FROM receipts r JOIN orders o USING (po_number) WHERE o.po_status = 'Cancelled' AND r.quantity_accepted > 0
