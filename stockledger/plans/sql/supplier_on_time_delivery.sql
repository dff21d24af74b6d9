-- on loaded_tables
-- Expected result of supplier_on_time_delivery on the loaded tables.
SELECT supplier_name, count(days_late) AS dated_receipts, count(*) FILTER (WHERE days_late <= 0) AS on_time_receipts,
  CASE WHEN count(days_late) > 0 THEN 100.0 * count(*) FILTER (WHERE days_late <= 0) / count(days_late) END AS on_time_pct,
  CASE WHEN count(days_late) > 0 THEN 100.0 * count(*) FILTER (WHERE days_late <= 0) / count(days_late) >= 95 END AS meets_target
FROM rec GROUP BY supplier_name
