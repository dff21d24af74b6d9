-- Expected result of check_zero_or_negative_cost, in DuckDB over the raw tables registered as views.
SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'SCHEMA-chk_unit_cost' AS rule_id, 'unit_cost' AS field, unit_cost AS value FROM po_lines WHERE (CASE WHEN regexp_full_match(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(unit_cost, '^[\s\x{0B}\x{85}\pZ]+|[\s\x{0B}\x{85}\pZ]+$', '', 'g') AS DECIMAL(38,10)) END) <= 0
