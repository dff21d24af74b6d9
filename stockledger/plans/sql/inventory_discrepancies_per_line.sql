-- on loaded_tables
-- Expected result of inventory_discrepancies_per_line on the loaded tables.
, per_line AS (
  SELECT l.po_number, l.sku, l.quantity_ordered, coalesce(sum(r.quantity_accepted), 0) AS a, coalesce(sum(r.quantity_damaged), 0) AS d,
         coalesce(sum(r.quantity_rejected), 0) AS j, coalesce(sum(r.quantity_received), 0) AS g
  FROM lines l LEFT JOIN receipts r ON r.po_number = l.po_number AND r.sku = l.sku GROUP BY l.po_number, l.sku, l.quantity_ordered)
SELECT o.supplier_name, x.sku, p.product_name, sum(x.quantity_ordered) AS total_ordered, sum(a) AS total_accepted,
  sum(d) AS total_damaged, sum(j) AS total_rejected, sum(x.quantity_ordered) - sum(a) AS shortfall,
  CASE WHEN sum(g) > 0 THEN sign(100 * (sum(d) + sum(j))) * ((20 * abs(100 * (sum(d) + sum(j))) + sum(g)) // (2 * sum(g))) / 10.0 END AS pct_never_accepted
FROM per_line x JOIN orders o USING (po_number) JOIN products p ON p.sku = x.sku
GROUP BY o.supplier_name, x.sku, p.product_name
HAVING sum(x.quantity_ordered) - sum(a) > 0 OR sum(d) + sum(j) > 0
