-- on loaded_tables
-- Expected result of inventory_kpis on the loaded tables.
SELECT count(*) FILTER (WHERE is_at_stockout_risk) AS at_risk_locations, sum(quantity_on_hand) AS quantity_on_hand FROM inv
