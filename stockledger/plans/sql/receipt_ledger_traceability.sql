-- on loaded_tables
-- Expected result of receipt_ledger_traceability on the loaded tables.
SELECT NULL::VARCHAR AS po_number, NULL::VARCHAR AS sku, NULL::INTEGER AS event_number, NULL::VARCHAR AS issue,
  NULL::INTEGER AS quantity_accepted, NULL::BIGINT AS ledger_rows, NULL::BIGINT AS ledger_quantity WHERE false
