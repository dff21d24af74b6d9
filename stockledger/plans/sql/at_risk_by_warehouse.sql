-- on loaded_tables
-- Expected result of at_risk_by_warehouse on the loaded tables.
SELECT warehouse_name, location_city, count(*) AS at_risk_positions FROM inv WHERE is_at_stockout_risk
GROUP BY warehouse_code, warehouse_name, location_city
