-- Expected result of check_receiving_duplicate_event, in DuckDB over the raw tables registered as views.
SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'SCHEMA-uq_receiving_po_line_event' AS rule_id, 'event_number' AS field, event_number AS value FROM (SELECT x.* FROM receipt_events x JOIN (SELECT po_number AS a, sku AS b, event_number AS c FROM receipt_events GROUP BY ALL HAVING count(*) > 1) d ON x.po_number IS NOT DISTINCT FROM d.a AND x.sku IS NOT DISTINCT FROM d.b AND x.event_number IS NOT DISTINCT FROM d.c) WHERE true
