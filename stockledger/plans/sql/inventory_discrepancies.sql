-- on loaded_tables
-- Expected result of inventory_discrepancies on the loaded tables.
SELECT o.supplier_name, l.sku, p.product_name, sum(l.quantity_ordered) AS total_ordered,
  sum(r.quantity_accepted) AS total_accepted, sum(r.quantity_damaged) AS total_damaged, sum(r.quantity_rejected) AS total_rejected,
  sum(l.quantity_ordered) - sum(r.quantity_accepted) AS shortfall,
  CASE WHEN sum(r.quantity_received) > 0 THEN sign(100 * (sum(r.quantity_damaged) + sum(r.quantity_rejected))) * ((20 * abs(100 * (sum(r.quantity_damaged) + sum(r.quantity_rejected))) + sum(r.quantity_received)) // (2 * sum(r.quantity_received))) / 10.0 END AS pct_never_accepted
FROM lines l JOIN orders o USING (po_number) JOIN products p ON p.sku = l.sku
JOIN receipts r ON r.po_number = l.po_number AND r.sku = l.sku
GROUP BY o.supplier_name, l.sku, p.product_name
HAVING sum(l.quantity_ordered) - sum(r.quantity_accepted) > 0 OR sum(r.quantity_damaged) + sum(r.quantity_rejected) > 0
