-- Expected result of check_negative_quantity, in DuckDB over the raw tables registered as views.
SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_quantity_positive' AS rule_id, 'quantity_ordered' AS field, quantity_ordered AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity_ordered, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '^([+-]?[0-9]+)', 1) AS INTEGER) END) < 0
