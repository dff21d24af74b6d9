-- Expected result of stock_movement_daily_stream, in DuckDB over the raw tables registered as views.
SELECT warehouse_code, sku, CAST(transaction_date AS DATE) AS movement_day, count(*) AS movements,
  coalesce(-sum(quantity_delta) FILTER (WHERE transaction_type = 'SHIPMENT'), 0) AS shipped_units,
  coalesce(sum(quantity_delta) FILTER (WHERE transaction_type = 'ADJUSTMENT'), 0) AS adjustment_net
FROM (SELECT DISTINCT ON (movement_id) * FROM stock_movements) GROUP BY ALL
