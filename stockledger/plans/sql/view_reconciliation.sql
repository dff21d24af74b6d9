-- on loaded_tables
-- Expected result of view_reconciliation on the loaded tables.
, v AS (
  SELECT 'supplier_rows' AS check_name, (SELECT count(*) FROM sperf) AS view_value, (SELECT count(*) FROM suppliers) AS base_value
  UNION ALL SELECT 'inventory_rows', (SELECT count(*) FROM inv), (SELECT count(*) FROM balances)
  UNION ALL SELECT 'receiving_rows', (SELECT count(*) FROM rec), (SELECT count(*) FROM receipts)
  UNION ALL SELECT 'po_count', (SELECT coalesce(sum(total_purchase_orders), 0) FROM sperf), (SELECT count(*) FROM orders)
  UNION ALL SELECT 'po_value', (SELECT coalesce(sum(total_po_value), 0) FROM sperf), (SELECT coalesce(sum(quantity_ordered * unit_cost), 0) FROM lines)
  UNION ALL SELECT 'on_hand', (SELECT coalesce(sum(quantity_on_hand), 0) FROM inv), (SELECT coalesce(sum(quantity_on_hand), 0) FROM balances)
  UNION ALL SELECT 'accepted', (SELECT coalesce(sum(quantity_accepted), 0) FROM rec), (SELECT coalesce(sum(quantity_accepted), 0) FROM receipts))
SELECT check_name, CAST(view_value AS DECIMAL(38,2)) AS view_value, CAST(base_value AS DECIMAL(38,2)) AS base_value,
  view_value = base_value AS passed FROM v
