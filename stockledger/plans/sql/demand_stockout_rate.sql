-- on loaded_tables
, history AS (
  SELECT *, sum(quantity_delta) OVER (PARTITION BY warehouse_code, sku ORDER BY movement_date ASC NULLS FIRST
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance FROM full_ledger),
monthly AS (
  SELECT CAST(date_trunc('month', movement_date) AS DATE) AS month, count(DISTINCT sku) AS demanded,
    count(DISTINCT CASE WHEN balance < 0 THEN sku END) AS short
  FROM history WHERE transaction_type = 'SHIPMENT' AND quantity_delta < 0 GROUP BY ALL)
SELECT month, demanded, short, 100.0 * short / demanded, 100.0 * short / demanded < 2 FROM monthly
