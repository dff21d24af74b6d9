-- The tables after loading master data, purchase orders and receipts once over the raw tables.
WITH sup_d AS (SELECT DISTINCT * FROM supplier_seed),
suppliers AS (
  SELECT supplier_name, contact_email, coalesce(lead_time_days, 7) AS lead_time_days,
         coalesce(supplier_status, 'Active') AS supplier_status
  FROM sup_d
  WHERE supplier_name IS NOT NULL AND coalesce(length(supplier_name), 0) <= 150 AND coalesce(length(contact_email), 0) <= 100
    AND coalesce(length(coalesce(supplier_status, 'Active')), 0) <= 20
    AND coalesce(supplier_status, 'Active') IN ('Active', 'On Hold', 'Inactive') AND coalesce(lead_time_days, 7) >= 0
),
products AS (
  SELECT sku, product_name, category, coalesce(unit_of_measure, 'EA') AS unit_of_measure,
         coalesce(safety_stock_level, 0) AS safety_stock_level
  FROM (SELECT DISTINCT * FROM product_seed)
  WHERE sku IS NOT NULL AND product_name IS NOT NULL AND coalesce(length(sku), 0) <= 50 AND coalesce(length(product_name), 0) <= 150
    AND coalesce(length(category), 0) <= 50 AND coalesce(length(coalesce(unit_of_measure, 'EA')), 0) <= 10 AND coalesce(safety_stock_level, 0) >= 0
),
warehouses AS (
  SELECT * FROM (SELECT DISTINCT * FROM warehouse_seed)
  WHERE warehouse_code IS NOT NULL AND warehouse_name IS NOT NULL AND location_city IS NOT NULL
    AND coalesce(length(warehouse_code), 0) <= 10 AND coalesce(length(warehouse_name), 0) <= 100 AND coalesce(length(location_city), 0) <= 100
),
master_balances AS (
  SELECT o.warehouse_code, o.sku, coalesce(o.quantity_on_hand, 0) AS quantity_on_hand, o.bin_location
  FROM (SELECT DISTINCT * FROM opening_stock) o
  WHERE o.warehouse_code IN (SELECT warehouse_code FROM warehouses) AND o.sku IN (SELECT sku FROM products)
    AND coalesce(o.quantity_on_hand, 0) >= 0 AND coalesce(length(o.bin_location), 0) <= 20
),
header_flags AS (
  SELECT po_number FROM (SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-uq_po_number' AS rule_id, 'po_number' AS field, po_number AS value FROM (SELECT h.* FROM po_headers h JOIN (SELECT po_number AS k FROM po_headers GROUP BY po_number HAVING count(*) > 1) d ON h.po_number IS NOT DISTINCT FROM d.k) WHERE true)
UNION ALL
SELECT po_number FROM (SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'RULE-001' AS rule_id, 'supplier_name' AS field, supplier_name AS value FROM po_headers WHERE (supplier_name IS NULL OR regexp_full_match(supplier_name, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
SELECT po_number FROM (SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'RULE-001' AS rule_id, 'supplier_name' AS field, supplier_name AS value FROM po_headers WHERE NOT (supplier_name IS NULL OR regexp_full_match(supplier_name, '[\s\x{0B}\x{85}\pZ]*')) AND supplier_name NOT IN (SELECT supplier_name FROM supplier_seed WHERE supplier_name IS NOT NULL))
UNION ALL
SELECT po_number FROM (SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-chk_delivery_date' AS rule_id, 'expected_delivery_date' AS field, expected_delivery_date AS value FROM po_headers WHERE (CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END) < (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END))
UNION ALL
SELECT po_number FROM (SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-not-null-po_status' AS rule_id, 'po_status' AS field, po_status AS value FROM po_headers WHERE (po_status IS NULL OR regexp_full_match(po_status, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
SELECT po_number FROM (SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-chk_po_status' AS rule_id, 'po_status' AS field, po_status AS value FROM po_headers WHERE NOT (po_status IS NULL OR regexp_full_match(po_status, '[\s\x{0B}\x{85}\pZ]*')) AND po_status NOT IN ('Open', 'Partially Received', 'Fully Received', 'Cancelled'))
  UNION ALL SELECT po_number FROM po_headers WHERE ((order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END) IS NULL)) OR (false OR (NOT (expected_delivery_date IS NULL OR regexp_full_match(expected_delivery_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END) IS NULL))
),
line_flags AS (
  SELECT po_number, sku FROM (SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_quantity_positive' AS rule_id, 'quantity_ordered' AS field, quantity_ordered AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0)
UNION ALL
SELECT po_number, sku FROM (SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_received_vs_ordered' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) > (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END))
UNION ALL
SELECT po_number, sku FROM (SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'FK-product_sku' AS rule_id, 'sku' AS field, sku AS value FROM po_lines WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM product_seed WHERE sku IS NOT NULL))
UNION ALL
SELECT po_number, sku FROM (SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_unit_cost' AS rule_id, 'unit_cost' AS field, unit_cost AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(38,10)) END) <= 0)
  UNION ALL SELECT po_number, sku FROM po_lines WHERE ((quantity_ordered IS NULL OR regexp_full_match(quantity_ordered, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (quantity_ordered IS NULL OR regexp_full_match(quantity_ordered, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((unit_cost IS NULL OR regexp_full_match(unit_cost, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (unit_cost IS NULL OR regexp_full_match(unit_cost, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(10,2)) END) IS NULL)) OR coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) = 0, false) OR coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0, false)
  UNION ALL SELECT po_number, sku FROM po_lines GROUP BY ALL HAVING count(*) > 1
),
clean_h AS (
  SELECT * FROM po_headers h WHERE NOT EXISTS (SELECT 1 FROM header_flags f WHERE f.po_number IS NOT DISTINCT FROM h.po_number)
),
orders AS (
  SELECT h.po_number, h.supplier_name, s.lead_time_days, s.supplier_status,
         (CASE WHEN regexp_full_match(h.order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(h.order_date AS DATE) END) AS order_date, (CASE WHEN regexp_full_match(h.expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(h.expected_delivery_date AS DATE) END) AS expected_delivery_date, h.po_status
  FROM clean_h h JOIN suppliers s ON s.supplier_name = h.supplier_name
),
lines AS (
  SELECT l.po_number, l.sku, (CASE WHEN regexp_full_match(regexp_replace(l.quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(l.quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_ordered,
         coalesce((CASE WHEN regexp_full_match(regexp_replace(l.quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(l.quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END), 0) AS quantity_received, TRY_CAST(regexp_replace(l.unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(10,2)) AS unit_cost
  FROM po_lines l
  JOIN orders o ON o.po_number = l.po_number
  JOIN products p ON p.sku = l.sku
  WHERE NOT EXISTS (SELECT 1 FROM line_flags f WHERE f.po_number IS NOT DISTINCT FROM l.po_number AND f.sku IS NOT DISTINCT FROM l.sku)
    AND NOT EXISTS (SELECT 1 FROM header_flags f WHERE f.po_number IS NOT DISTINCT FROM l.po_number)
),
event_flags AS (
  SELECT po_number, sku, event_number FROM (SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'SCHEMA-chk_receiving_quality_breakdown' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM receipt_events WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL OR (CASE WHEN regexp_full_match(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) + (CASE WHEN regexp_full_match(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) + (CASE WHEN regexp_full_match(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) <> (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END))
UNION ALL
SELECT po_number, sku, event_number FROM (SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'SCHEMA-chk_receiving_quality_nonnegative' AS rule_id, 'quantity_damaged' AS field, quantity_damaged AS value FROM receipt_events WHERE coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0, false) OR coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) <= 0, false))
UNION ALL
SELECT po_number, sku, event_number FROM (SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'LOGIC-received_before_ordered' AS rule_id, 'received_date' AS field, received_date AS value FROM receipt_events WHERE (CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(received_date, 'T', ' ') AS TIMESTAMP) END) < (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) END))
UNION ALL
SELECT po_number, sku, event_number FROM (SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'FK-warehouse_code' AS rule_id, 'warehouse_code' AS field, warehouse_code AS value FROM receipt_events WHERE warehouse_code IS NULL OR warehouse_code NOT IN (SELECT warehouse_code FROM warehouse_seed WHERE warehouse_code IS NOT NULL))
UNION ALL
SELECT po_number, sku, event_number FROM (SELECT 'events' AS dataset, po_number, sku AS sku, event_number AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') || ':' || coalesce(event_number, '') AS record_id, 'SCHEMA-uq_receiving_po_line_event' AS rule_id, 'event_number' AS field, event_number AS value FROM (SELECT x.* FROM receipt_events x JOIN (SELECT po_number AS a, sku AS b, event_number AS c FROM receipt_events GROUP BY ALL HAVING count(*) > 1) d ON x.po_number IS NOT DISTINCT FROM d.a AND x.sku IS NOT DISTINCT FROM d.b AND x.event_number IS NOT DISTINCT FROM d.c) WHERE true)
  UNION ALL SELECT po_number, sku, event_number FROM receipt_events WHERE ((event_number IS NULL OR regexp_full_match(event_number, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (event_number IS NULL OR regexp_full_match(event_number, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((quantity_accepted IS NULL OR regexp_full_match(quantity_accepted, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (quantity_accepted IS NULL OR regexp_full_match(quantity_accepted, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((quantity_damaged IS NULL OR regexp_full_match(quantity_damaged, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (quantity_damaged IS NULL OR regexp_full_match(quantity_damaged, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((quantity_rejected IS NULL OR regexp_full_match(quantity_rejected, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (quantity_rejected IS NULL OR regexp_full_match(quantity_rejected, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL)) OR ((order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(order_date, 'T', ' ') AS TIMESTAMP) END) IS NULL)) OR ((received_date IS NULL OR regexp_full_match(received_date, '[\s\x{0B}\x{85}\pZ]*')) OR (NOT (received_date IS NULL OR regexp_full_match(received_date, '[\s\x{0B}\x{85}\pZ]*')) AND (CASE WHEN regexp_full_match(received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(received_date, 'T', ' ') AS TIMESTAMP) END) IS NULL))
),
receipts AS (
  SELECT e.po_number, e.sku, (CASE WHEN regexp_full_match(regexp_replace(e.event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(e.event_number, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS event_number, e.warehouse_code,
         (CASE WHEN regexp_full_match(e.received_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?') THEN TRY_CAST(replace(e.received_date, 'T', ' ') AS TIMESTAMP) END) AS received_date, (CASE WHEN regexp_full_match(regexp_replace(e.quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(e.quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_received,
         (CASE WHEN regexp_full_match(regexp_replace(e.quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(e.quantity_accepted, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_accepted, (CASE WHEN regexp_full_match(regexp_replace(e.quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(e.quantity_damaged, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_damaged,
         (CASE WHEN regexp_full_match(regexp_replace(e.quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(e.quantity_rejected, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) AS quantity_rejected
  FROM receipt_events e
  JOIN lines l ON l.po_number = e.po_number AND l.sku = e.sku
  JOIN warehouses w ON w.warehouse_code = e.warehouse_code
  WHERE NOT EXISTS (SELECT 1 FROM event_flags f WHERE f.po_number IS NOT DISTINCT FROM e.po_number
    AND f.sku IS NOT DISTINCT FROM e.sku AND f.event_number IS NOT DISTINCT FROM e.event_number)
),
ledger AS (
  SELECT warehouse_code, sku, 'OPENING_BALANCE' AS transaction_type, quantity_on_hand AS quantity_delta,
         NULL::VARCHAR AS po_number, NULL::INTEGER AS event_number
  FROM master_balances
  UNION ALL
  SELECT warehouse_code, sku, 'RECEIPT', quantity_accepted, po_number, event_number FROM receipts WHERE quantity_accepted > 0
),
balances AS (
  SELECT k.warehouse_code, k.sku, CAST(sum(k.quantity_delta) AS INTEGER) AS quantity_on_hand, any_value(b.bin_location) AS bin_location
  FROM ledger k LEFT JOIN master_balances b USING (warehouse_code, sku)
  GROUP BY k.warehouse_code, k.sku
),
inv AS (
  SELECT b.*, w.warehouse_name, w.location_city, p.product_name, p.category, p.safety_stock_level,
         b.quantity_on_hand - p.safety_stock_level AS units_above_safety_stock,
         b.quantity_on_hand <= p.safety_stock_level AS is_at_stockout_risk
  FROM balances b JOIN warehouses w USING (warehouse_code) JOIN products p USING (sku)
),
rec AS (
  SELECT r.*, o.supplier_name, o.expected_delivery_date, o.order_date, w.warehouse_name, w.location_city, p.product_name,
         CAST(r.received_date AS DATE) - o.expected_delivery_date AS days_late
  FROM receipts r JOIN orders o USING (po_number) JOIN warehouses w USING (warehouse_code) JOIN products p USING (sku)
),
departments AS (
  SELECT department_name, department_type, coalesce(department_status, 'Active') AS department_status
  FROM (SELECT DISTINCT * FROM department_seed)
  WHERE department_name IS NOT NULL AND coalesce(length(department_name), 0) <= 100 AND coalesce(length(department_type), 0) <= 50
    AND coalesce(length(coalesce(department_status, 'Active')), 0) <= 20
    AND (department_type IS NULL OR department_type IN ('Operations', 'Procurement', 'Inventory', 'Finance', 'IT', 'Executive', 'Support'))
),
employees AS (
  SELECT * FROM (SELECT DISTINCT * FROM employee_roster)
  WHERE employee_number IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND job_title IS NOT NULL
    AND coalesce(length(employee_number), 0) <= 25 AND coalesce(length(first_name), 0) <= 75 AND coalesce(length(last_name), 0) <= 75 AND coalesce(length(job_title), 0) <= 100
    AND coalesce(length(coalesce(employee_status, 'Active')), 0) <= 20
    AND coalesce(employee_status, 'Active') IN ('Active', 'On Leave', 'Inactive', 'Retired')
    AND department_name IN (SELECT department_name FROM departments)
),
movements_posted AS (
  SELECT movement_id, warehouse_code, sku, transaction_type, quantity_delta, transaction_date, left(notes, 255) AS notes
  FROM stock_movements
  WHERE transaction_type IN ('SHIPMENT', 'ADJUSTMENT')
    AND warehouse_code IN (SELECT warehouse_code FROM warehouses) AND sku IN (SELECT sku FROM products)
),
full_ledger AS (
  SELECT warehouse_code, sku, 'OPENING_BALANCE' AS transaction_type, quantity_on_hand AS quantity_delta,
         NULL::TIMESTAMP AS movement_date, 'opening' AS source_ref
  FROM master_balances
  UNION ALL
  SELECT warehouse_code, sku, 'RECEIPT', quantity_accepted, received_date, po_number || ':' || sku || ':' || CAST(event_number AS VARCHAR)
  FROM receipts WHERE quantity_accepted > 0
  UNION ALL
  SELECT warehouse_code, sku, transaction_type, quantity_delta, transaction_date, CAST(movement_id AS VARCHAR) FROM movements_posted
),
sperf AS (
  SELECT s.supplier_name, s.supplier_status, s.lead_time_days AS quoted_lead_time_days, count(o.po_number) AS total_purchase_orders,
    sum((o.expected_delivery_date - o.order_date) * o.w) AS ws, sum(CASE WHEN o.expected_delivery_date IS NOT NULL THEN o.w END) AS wn,
    sum(o.value) AS total_po_value
  FROM suppliers s
  LEFT JOIN (
    SELECT o.*, coalesce(c.n_lines, 1) AS w, c.value FROM orders o
    LEFT JOIN (SELECT po_number, count(*) AS n_lines, sum(quantity_ordered * unit_cost) AS value FROM lines GROUP BY 1) c USING (po_number)
  ) o ON o.supplier_name = s.supplier_name
  GROUP BY s.supplier_name, s.supplier_status, s.lead_time_days
)
