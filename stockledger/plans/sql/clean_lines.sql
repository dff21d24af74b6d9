-- Expected result of clean_lines, in DuckDB over the raw tables registered as views.
WITH header_flags AS (
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-uq_po_number' AS rule_id, 'po_number' AS field, po_number AS value FROM (SELECT h.* FROM po_headers h JOIN (SELECT po_number AS k FROM po_headers GROUP BY po_number HAVING count(*) > 1) d ON h.po_number IS NOT DISTINCT FROM d.k) WHERE true)
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'RULE-001' AS rule_id, 'supplier_name' AS field, supplier_name AS value FROM po_headers WHERE (supplier_name IS NULL OR regexp_full_match(supplier_name, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'RULE-001' AS rule_id, 'supplier_name' AS field, supplier_name AS value FROM po_headers WHERE NOT (supplier_name IS NULL OR regexp_full_match(supplier_name, '[\s\x{0B}\x{85}\pZ]*')) AND supplier_name NOT IN (SELECT supplier_name FROM supplier_seed WHERE supplier_name IS NOT NULL))
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-chk_delivery_date' AS rule_id, 'expected_delivery_date' AS field, expected_delivery_date AS value FROM po_headers WHERE (CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END) < (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END))
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-not-null-po_status' AS rule_id, 'po_status' AS field, po_status AS value FROM po_headers WHERE (po_status IS NULL OR regexp_full_match(po_status, '[\s\x{0B}\x{85}\pZ]*')))
UNION ALL
(SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-chk_po_status' AS rule_id, 'po_status' AS field, po_status AS value FROM po_headers WHERE NOT (po_status IS NULL OR regexp_full_match(po_status, '[\s\x{0B}\x{85}\pZ]*')) AND po_status NOT IN ('Open', 'Partially Received', 'Fully Received', 'Cancelled'))
), line_flags AS (
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_quantity_positive' AS rule_id, 'quantity_ordered' AS field, quantity_ordered AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0)
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_received_vs_ordered' AS rule_id, 'quantity_received' AS field, quantity_received AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_received, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) > (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END))
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'FK-product_sku' AS rule_id, 'sku' AS field, sku AS value FROM po_lines WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM product_seed WHERE sku IS NOT NULL))
UNION ALL
(SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_unit_cost' AS rule_id, 'unit_cost' AS field, unit_cost AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(38,10)) END) <= 0)
)
SELECT * FROM po_lines l
WHERE NOT EXISTS (SELECT 1 FROM line_flags f WHERE f.po_number IS NOT DISTINCT FROM l.po_number AND f.sku IS NOT DISTINCT FROM l.sku)
  AND NOT EXISTS (SELECT 1 FROM header_flags f WHERE f.po_number IS NOT DISTINCT FROM l.po_number)
