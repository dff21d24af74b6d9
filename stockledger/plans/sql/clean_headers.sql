-- Expected result of clean_headers, in DuckDB over the raw tables registered as views.
WITH flagged AS (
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
)
SELECT * FROM po_headers h
WHERE NOT EXISTS (SELECT 1 FROM flagged f WHERE f.po_number IS NOT DISTINCT FROM h.po_number)
