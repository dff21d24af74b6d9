-- Expected result of check_receiving_before_order, in DuckDB over the raw tables registered as views.
SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'LOGIC-received_before_ordered' AS rule_id, 'received_date' AS field, received_date AS value FROM receipt_events WHERE (CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(received_date, 'T', ' ') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) END)
