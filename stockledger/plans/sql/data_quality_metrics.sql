-- Expected result of data_quality_metrics, in DuckDB over the raw tables registered as views.
SELECT 'po_headers' AS table_name, count(*) AS rows,
  100.0 * count(*) FILTER (WHERE NOT (po_number IS NULL OR regexp_full_match(po_number, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (supplier_name IS NULL OR regexp_full_match(supplier_name, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (order_date IS NULL OR regexp_full_match(order_date, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (po_status IS NULL OR regexp_full_match(po_status, '[\s\x{0B}\x{85}\pZ]*'))) / count(*) AS complete_pct,
  100.0 * count(*) FILTER (WHERE supplier_name IN (SELECT supplier_name FROM supplier_seed)) / count(*) AS integrity_pct,
  count(*) FILTER (WHERE (SELECT count(*) FROM po_headers x WHERE x.po_number IS NOT DISTINCT FROM h.po_number) > 1) AS duplicate_rows
FROM po_headers h
UNION ALL
SELECT 'po_lines', count(*),
  100.0 * count(*) FILTER (WHERE NOT (po_number IS NULL OR regexp_full_match(po_number, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (sku IS NULL OR regexp_full_match(sku, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (quantity_ordered IS NULL OR regexp_full_match(quantity_ordered, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (unit_cost IS NULL OR regexp_full_match(unit_cost, '[\s\x{0B}\x{85}\pZ]*'))) / count(*),
  100.0 * count(*) FILTER (WHERE sku IN (SELECT sku FROM product_seed) AND po_number IN (SELECT po_number FROM po_headers)) / count(*),
  count(*) FILTER (WHERE (SELECT count(*) FROM po_lines x WHERE x.po_number IS NOT DISTINCT FROM l.po_number AND x.sku IS NOT DISTINCT FROM l.sku) > 1)
FROM po_lines l
UNION ALL
SELECT 'receipt_events', count(*),
  100.0 * count(*) FILTER (WHERE NOT (po_number IS NULL OR regexp_full_match(po_number, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (sku IS NULL OR regexp_full_match(sku, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (event_number IS NULL OR regexp_full_match(event_number, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (received_date IS NULL OR regexp_full_match(received_date, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (warehouse_code IS NULL OR regexp_full_match(warehouse_code, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (quantity_received IS NULL OR regexp_full_match(quantity_received, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (quantity_accepted IS NULL OR regexp_full_match(quantity_accepted, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (quantity_damaged IS NULL OR regexp_full_match(quantity_damaged, '[\s\x{0B}\x{85}\pZ]*')) AND NOT (quantity_rejected IS NULL OR regexp_full_match(quantity_rejected, '[\s\x{0B}\x{85}\pZ]*'))) / count(*),
  100.0 * count(*) FILTER (WHERE warehouse_code IN (SELECT warehouse_code FROM warehouse_seed)
     AND EXISTS (SELECT 1 FROM po_lines p WHERE p.po_number = e.po_number AND p.sku = e.sku)) / count(*),
  count(*) FILTER (WHERE (SELECT count(*) FROM receipt_events x WHERE x.po_number IS NOT DISTINCT FROM e.po_number
     AND x.sku IS NOT DISTINCT FROM e.sku AND x.event_number IS NOT DISTINCT FROM e.event_number) > 1)
FROM receipt_events e
