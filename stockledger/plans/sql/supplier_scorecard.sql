-- on loaded_tables
-- Expected result of supplier_scorecard on the loaded tables.
SELECT CAST(row_number() OVER (ORDER BY var DESC NULLS FIRST, supplier_name) AS INTEGER) AS rank_position,
  supplier_name, supplier_status, quoted_lead_time_days, total_purchase_orders, avg_planned_lead_time_days, var AS avg_days_over_quoted_lead_time,
  total_po_value
FROM (SELECT *, CASE WHEN wn > 0 THEN sign(ws) * ((20 * abs(ws) + wn) // (2 * wn)) / 10.0 END AS avg_planned_lead_time_days, CASE WHEN wn > 0 THEN sign(ws - quoted_lead_time_days * wn) * ((20 * abs(ws - quoted_lead_time_days * wn) + wn) // (2 * wn)) / 10.0 END AS var FROM sperf)
