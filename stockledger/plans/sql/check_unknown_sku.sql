-- Expected result of check_unknown_sku, in DuckDB over the raw tables registered as views.
SELECT 'lines' AS dataset, po_number, sku AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') || ':' || coalesce(sku, '') AS record_id, 'FK-product_sku' AS rule_id, 'sku' AS field, sku AS value FROM po_lines WHERE sku IS NULL OR sku NOT IN (SELECT sku FROM product_seed WHERE sku IS NOT NULL)
