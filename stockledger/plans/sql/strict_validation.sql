-- Expected result of strict_validation, in DuckDB over the raw tables registered as views.
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'order_date' AS field, order_date AS value FROM po_headers WHERE (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'order_date' AS field, order_date AS value FROM po_headers WHERE NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) IS NULL)
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'expected_delivery_date' AS field, expected_delivery_date AS value FROM po_headers WHERE NOT (expected_delivery_date IS NULL OR regexp_full_match(expected_delivery_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END) IS NULL)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-missing' AS rule_id, 'quantity_ordered' AS field, quantity_ordered AS value FROM po_lines WHERE (quantity_ordered IS NULL OR regexp_full_match(quantity_ordered, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-malformed' AS rule_id, 'quantity_ordered' AS field, quantity_ordered AS value FROM po_lines WHERE NOT (quantity_ordered IS NULL OR regexp_full_match(quantity_ordered, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-missing' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM po_lines WHERE (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-malformed' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM po_lines WHERE NOT (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-missing' AS rule_id, 'unit_cost' AS field, unit_cost AS value FROM po_lines WHERE (unit_cost IS NULL OR regexp_full_match(unit_cost, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-malformed' AS rule_id, 'unit_cost' AS field, unit_cost AS value FROM po_lines WHERE NOT (unit_cost IS NULL OR regexp_full_match(unit_cost, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'event_number' AS field, event_number AS value FROM receipt_events WHERE (event_number IS NULL OR regexp_full_match(event_number, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'event_number' AS field, event_number AS value FROM receipt_events WHERE NOT (event_number IS NULL OR regexp_full_match(event_number, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'order_date' AS field, order_date AS value FROM receipt_events WHERE (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'order_date' AS field, order_date AS value FROM receipt_events WHERE NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'received_date' AS field, received_date AS value FROM receipt_events WHERE (received_date IS NULL OR regexp_full_match(received_date, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'received_date' AS field, received_date AS value FROM receipt_events WHERE NOT (received_date IS NULL OR regexp_full_match(received_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(received_date, 'T', ' ') AS TIMESTAMP) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM receipt_events WHERE (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM receipt_events WHERE NOT (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'quantity_accepted' AS field, quantity_accepted AS value FROM receipt_events WHERE (quantity_accepted IS NULL OR regexp_full_match(quantity_accepted, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'quantity_accepted' AS field, quantity_accepted AS value FROM receipt_events WHERE NOT (quantity_accepted IS NULL OR regexp_full_match(quantity_accepted, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'quantity_damaged' AS field, quantity_damaged AS value FROM receipt_events WHERE (quantity_damaged IS NULL OR regexp_full_match(quantity_damaged, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'quantity_damaged' AS field, quantity_damaged AS value FROM receipt_events WHERE NOT (quantity_damaged IS NULL OR regexp_full_match(quantity_damaged, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-missing' AS rule_id, 'quantity_rejected' AS field, quantity_rejected AS value FROM receipt_events WHERE (quantity_rejected IS NULL OR regexp_full_match(quantity_rejected, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'STRICT-malformed' AS rule_id, 'quantity_rejected' AS field, quantity_rejected AS value FROM receipt_events WHERE NOT (quantity_rejected IS NULL OR regexp_full_match(quantity_rejected, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-zero_ordered' AS rule_id, 'quantity_ordered' AS field, quantity_ordered AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) = 0)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-negative_received' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'STRICT-uq_po_line' AS rule_id, 'sku' AS field, sku AS value FROM (SELECT x.* FROM po_lines x JOIN (SELECT po_number AS a, sku AS b FROM po_lines GROUP BY ALL HAVING count(*) > 1) d ON x.po_number IS NOT DISTINCT FROM d.a AND x.sku IS NOT DISTINCT FROM d.b) WHERE true)
