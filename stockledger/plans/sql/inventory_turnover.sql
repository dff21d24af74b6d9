-- on loaded_tables
, months AS (
  SELECT unnest(range(date_trunc('month', min(movement_date)), max(movement_date) + INTERVAL 1 SECOND, INTERVAL 1 MONTH)) AS month FROM full_ledger),
month_ends AS (
  SELECT sku, month, coalesce(sum(quantity_delta) FILTER (movement_date IS NULL OR movement_date < month + INTERVAL 1 MONTH), 0) AS stock,
    coalesce(-sum(quantity_delta) FILTER (transaction_type = 'SHIPMENT' AND date_trunc('month', movement_date) = month), 0) AS shipped
  FROM full_ledger CROSS JOIN months GROUP BY sku, month)
SELECT sku, year(month) AS year, sum(shipped) AS shipped_units, avg(stock) AS avg_stock,
  CASE WHEN avg(stock) > 0 THEN sum(shipped) / avg(stock) END AS turnover
FROM month_ends GROUP BY ALL
