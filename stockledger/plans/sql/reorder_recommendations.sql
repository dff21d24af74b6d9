-- on loaded_tables
, stock AS (SELECT warehouse_code, sku, sum(quantity_delta) AS on_hand FROM full_ledger GROUP BY ALL),
short AS (
  SELECT sku, product_name, sum(greatest(safety_stock_level - on_hand, 0)) AS shortage FROM stock JOIN products USING (sku) GROUP BY ALL),
incoming AS (
  SELECT sku, sum(quantity_ordered - quantity_received) AS units FROM lines JOIN orders USING (po_number)
  WHERE po_status IN ('Open', 'Partially Received') GROUP BY sku),
latest AS (
  SELECT sku, supplier_name, unit_cost FROM lines JOIN orders USING (po_number) WHERE supplier_status = 'Active'
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY order_date DESC, po_number DESC) = 1)
SELECT sku, product_name, shortage, coalesce(units, 0), shortage - coalesce(units, 0), supplier_name, unit_cost,
  (shortage - coalesce(units, 0)) * unit_cost
FROM short LEFT JOIN incoming USING (sku) LEFT JOIN latest USING (sku)
WHERE shortage > coalesce(units, 0)
