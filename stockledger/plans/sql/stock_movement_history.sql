-- on loaded_tables
-- Expected result of stock_movement_history on the loaded tables.
SELECT warehouse_code, sku, transaction_type, source_ref, movement_date, quantity_delta,
  sum(quantity_delta) OVER (PARTITION BY warehouse_code, sku ORDER BY movement_date ASC NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_balance
FROM full_ledger
