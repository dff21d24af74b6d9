-- on loaded_tables
-- Expected result of po_cycle_time on the loaded tables.
, cyc AS (SELECT supplier_name, po_number, CAST(max(received_date) AS DATE) - any_value(order_date) AS cycle_days FROM rec GROUP BY ALL)
SELECT supplier_name, count(*) AS received_orders, avg(cycle_days) AS avg_cycle_days, max(cycle_days) AS max_cycle_days FROM cyc GROUP BY supplier_name
