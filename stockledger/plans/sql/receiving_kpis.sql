-- on loaded_tables
-- Expected result of receiving_kpis on the loaded tables.
SELECT count(*) AS receiving_events, avg(days_late) AS avg_delivery_variance,
  count(*) FILTER (WHERE days_late > 0) AS late_receiving_events, sum(quantity_accepted) AS accepted_units,
  sum(quantity_damaged) AS damaged_units, sum(quantity_rejected) AS rejected_units,
  CASE WHEN sum(quantity_received) <> 0 THEN CAST(sum(quantity_damaged + quantity_rejected) AS DOUBLE) / sum(quantity_received) END AS receipt_exception_rate
FROM rec
