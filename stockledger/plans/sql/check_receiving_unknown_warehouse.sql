-- Expected result of check_receiving_unknown_warehouse, in DuckDB over the raw tables registered as views.
SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'FK-warehouse_code' AS rule_id, 'warehouse_code' AS field, warehouse_code AS value FROM receipt_events WHERE warehouse_code IS NULL OR warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_seed WHERE warehouse_code IS NOT NULL)
