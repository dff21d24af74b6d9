-- on loaded_tables
-- Expected result of ledger_balance_reconciliation on the loaded tables.
, sums AS (SELECT warehouse_code, sku, sum(quantity_delta) AS q FROM full_ledger GROUP BY ALL)
SELECT coalesce(b.warehouse_code, s.warehouse_code) AS warehouse_code, coalesce(b.sku, s.sku) AS sku, b.quantity_on_hand AS balance_quantity,
  s.q AS ledger_quantity, s.q - b.quantity_on_hand AS difference
FROM balances b FULL JOIN sums s ON s.warehouse_code = b.warehouse_code AND s.sku = b.sku
WHERE b.quantity_on_hand IS DISTINCT FROM s.q
