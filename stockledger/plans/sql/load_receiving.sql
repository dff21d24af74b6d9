-- on loaded_tables
-- Expected result of load_receiving on the loaded tables.
SELECT count(*) AS events_read, count(*) FILTER (WHERE q) AS events_quarantined,
  count(*) - count(*) FILTER (WHERE q) - (SELECT count(*) FROM receipts) AS events_unresolved, 0::BIGINT AS events_already_loaded,
  (SELECT count(*) FROM receipts) AS events_loaded, (SELECT count(*) FROM ledger) AS ledger_rows_added, (SELECT count(*) FROM balances) AS balances_written
FROM (SELECT EXISTS (SELECT 1 FROM event_flags f WHERE f.po_number IS NOT DISTINCT FROM e.po_number
  AND f.sku IS NOT DISTINCT FROM e.sku AND f.event_number IS NOT DISTINCT FROM e.event_number) AS q FROM receipt_events e)
