-- on loaded_tables
-- Expected result of inventory_adjustment_rate on the loaded tables.
SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month, count(*) AS ledger_rows,
  count(*) FILTER (WHERE transaction_type = 'ADJUSTMENT') AS adjustment_rows,
  count(*) FILTER (WHERE transaction_type = 'ADJUSTMENT') / count(*) AS adjustment_rate
FROM full_ledger WHERE transaction_type <> 'OPENING_BALANCE' GROUP BY 1
