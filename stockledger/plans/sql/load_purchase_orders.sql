-- on loaded_tables
-- Expected result of load_purchase_orders on the loaded tables.
SELECT 'headers' AS entity, count(*) AS rows_read,
  count(*) FILTER (WHERE q) AS quarantined, 0::BIGINT AS already_loaded,
  count(*) FILTER (WHERE NOT q AND NOT resolved) AS unresolved, count(*) FILTER (WHERE NOT q AND resolved) AS loaded
FROM (SELECT EXISTS (SELECT 1 FROM header_flags f WHERE f.po_number IS NOT DISTINCT FROM h.po_number) AS q,
             h.supplier_name IN (SELECT supplier_name FROM suppliers) AS resolved FROM po_headers h)
UNION ALL
SELECT 'lines', count(*), count(*) FILTER (WHERE q), 0, count(*) - count(*) FILTER (WHERE q) - (SELECT count(*) FROM lines), (SELECT count(*) FROM lines)
FROM (SELECT EXISTS (SELECT 1 FROM line_flags f WHERE f.po_number IS NOT DISTINCT FROM l.po_number AND f.sku IS NOT DISTINCT FROM l.sku)
          OR EXISTS (SELECT 1 FROM header_flags f WHERE f.po_number IS NOT DISTINCT FROM l.po_number) AS q FROM po_lines l)
