-- on loaded_tables
, days AS (
  SELECT warehouse_code, sku, CAST(movement_date AS DATE) AS day, sum(greatest(quantity_delta, 0)) AS inflow, sum(quantity_delta) AS change
  FROM full_ledger GROUP BY ALL),
layers AS (
  SELECT *, sum(change) OVER (PARTITION BY warehouse_code, sku) - sum(inflow) OVER (PARTITION BY warehouse_code, sku
    ORDER BY day DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + inflow AS remaining FROM days)
SELECT warehouse_code, sku, day, least(inflow, remaining), (SELECT max(day) FROM days) - day
FROM layers WHERE least(inflow, remaining) > 0
