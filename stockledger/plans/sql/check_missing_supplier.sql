-- Expected result of check_missing_supplier, in DuckDB over the raw tables registered as views.
SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'RULE-001' AS rule_id, 'supplier_name' AS field, supplier_name AS value FROM po_headers WHERE (supplier_name IS NULL OR regexp_full_match(supplier_name, '[\s\x{0B}\x{85}\pZ]*'))
