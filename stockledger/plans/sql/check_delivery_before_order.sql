-- Expected result of check_delivery_before_order, in DuckDB over the raw tables registered as views.
SELECT 'headers' AS dataset, po_number, NULL::VARCHAR AS sku, NULL::VARCHAR AS event_number, coalesce(po_number, '') AS record_id, 'SCHEMA-chk_delivery_date' AS rule_id, 'expected_delivery_date' AS field, expected_delivery_date AS value FROM po_headers WHERE (CASE WHEN regexp_full_match(expected_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(expected_delivery_date AS DATE) END) < (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END)
