-- Expected result of check_blank_status, in DuckDB over the raw tables registered as views.
SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-not-null-po_status' AS rule_id, 'po_status' AS field, po_status AS value FROM po_headers WHERE (po_status IS NULL OR regexp_full_match(po_status, '[\s\x{0B}\x{85}\pZ]*'))
