-- on loaded_tables
-- Expected result of supplier_lead_time_variance on the loaded tables.
SELECT supplier_name, lead_time_days AS quoted_lead_time_days, count(*) AS total_purchase_orders,
  CASE WHEN count(expected_delivery_date - order_date) > 0 THEN sign(sum(expected_delivery_date - order_date)) * ((20 * abs(sum(expected_delivery_date - order_date)) + count(expected_delivery_date - order_date)) // (2 * count(expected_delivery_date - order_date))) / 10.0 END AS avg_planned_lead_time_days,
  CASE WHEN count(expected_delivery_date - order_date) > 0 THEN sign(sum(expected_delivery_date - order_date) - lead_time_days * count(expected_delivery_date - order_date)) * ((20 * abs(sum(expected_delivery_date - order_date) - lead_time_days * count(expected_delivery_date - order_date)) + count(expected_delivery_date - order_date)) // (2 * count(expected_delivery_date - order_date))) / 10.0 END AS avg_days_over_quoted_lead_time
FROM orders GROUP BY supplier_name, lead_time_days
