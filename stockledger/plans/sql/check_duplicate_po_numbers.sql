-- Expected result of check_duplicate_po_numbers, in DuckDB over the raw tables registered as views.
SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-uq_po_number' AS rule_id, 'po_number' AS field, po_number AS value FROM (SELECT h.* FROM po_headers h JOIN (SELECT po_number AS k FROM po_headers GROUP BY po_number HAVING count(*) > 1) d ON h.po_number IS NOT DISTINCT FROM d.k) WHERE true
