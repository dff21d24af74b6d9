-- on loaded_tables
-- Expected result of publish_report_datasets on the loaded tables.
SELECT 'vw_supplier_performance' AS view_name, count(*) AS row_count FROM sperf
UNION ALL SELECT 'vw_inventory_status', count(*) FROM inv
UNION ALL SELECT 'vw_receiving_performance', count(*) FROM rec
