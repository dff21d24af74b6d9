-- on loaded_tables
, stock AS (
  SELECT warehouse_code, sku, sum(quantity_delta) - any_value(safety_stock_level) AS over FROM full_ledger JOIN products USING (sku) GROUP BY ALL),
ranked AS (
  SELECT *, abs(over) AS units, sum(abs(over)) OVER (PARTITION BY sku, over > 0 ORDER BY abs(over) DESC, warehouse_code ROWS UNBOUNDED PRECEDING) AS upto
  FROM stock WHERE over <> 0)
SELECT g.sku, g.warehouse_code, r.warehouse_code, least(g.upto, r.upto) - greatest(g.upto - g.units, r.upto - r.units)
FROM ranked g JOIN ranked r ON g.sku = r.sku AND g.over > 0 AND r.over < 0 AND g.upto > r.upto - r.units AND g.upto - g.units < r.upto
