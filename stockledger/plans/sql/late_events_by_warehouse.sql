-- on loaded_tables
-- Expected result of late_events_by_warehouse on the loaded tables.
SELECT warehouse_name, location_city, count(*) AS late_receiving_events FROM rec WHERE days_late > 0
GROUP BY warehouse_code, warehouse_name, location_city
