-- on loaded_tables
-- Expected result of line_receipt_reconciliation on the loaded tables.
SELECT l.po_number, l.sku, l.quantity_ordered, l.quantity_received, count(r.po_number) AS receipt_count,
  coalesce(sum(r.quantity_accepted), 0) AS accepted_from_receipts, l.quantity_ordered - coalesce(sum(r.quantity_accepted), 0) AS open_quantity,
  coalesce(sum(r.quantity_accepted), 0) > l.quantity_ordered AS over_received,
  l.quantity_received <> coalesce(sum(r.quantity_accepted), 0) AS recorded_mismatch
FROM lines l LEFT JOIN receipts r ON r.po_number = l.po_number AND r.sku = l.sku
GROUP BY l.po_number, l.sku, l.quantity_ordered, l.quantity_received
