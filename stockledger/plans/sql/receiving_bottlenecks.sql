-- on loaded_tables
-- Expected result of receiving_bottlenecks on the loaded tables.
SELECT warehouse_name, location_city, count(*) AS total_receipts,
  CASE WHEN count(days_late) > 0 THEN sign(sum(days_late)) * ((20 * abs(sum(days_late)) + count(days_late)) // (2 * count(days_late))) / 10.0 END AS avg_days_late, count(*) FILTER (WHERE days_late > 0) AS late_receipt_count
FROM rec GROUP BY warehouse_name, location_city
