-- on loaded_tables
-- Expected result of weighted_lead_time_variance on the loaded tables.
SELECT count(*) AS purchase_orders,
  CASE WHEN count(*) > 0 THEN sign(sum(expected_delivery_date - order_date - lead_time_days)) * ((20 * abs(sum(expected_delivery_date - order_date - lead_time_days)) + count(*)) // (2 * count(*))) / 10.0 END AS weighted_variance
FROM orders WHERE expected_delivery_date IS NOT NULL
