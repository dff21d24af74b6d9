-- on loaded_tables
, flows AS (
  SELECT f.*, quantity_delta > 0 AS inflow, abs(quantity_delta) AS units, l.unit_cost,
    sum(abs(quantity_delta)) OVER (PARTITION BY f.warehouse_code, f.sku, quantity_delta > 0
      ORDER BY movement_date NULLS FIRST, source_ref ROWS UNBOUNDED PRECEDING) AS upto
  FROM full_ledger f LEFT JOIN (SELECT po_number || ':' || sku || ':' AS ref, unit_cost FROM lines) l
    ON f.transaction_type = 'RECEIPT' AND regexp_replace(f.source_ref, '[0-9]+$', '') = l.ref
  WHERE quantity_delta <> 0),
costs AS (
  SELECT o.warehouse_code, o.sku, o.source_ref, sum(least(o.upto, i.upto) - greatest(o.upto - o.units, i.upto - i.units)) AS costed,
    sum((least(o.upto, i.upto) - greatest(o.upto - o.units, i.upto - i.units)) * i.unit_cost) AS cost
  FROM flows o JOIN flows i ON o.warehouse_code = i.warehouse_code AND o.sku = i.sku AND i.inflow AND i.unit_cost IS NOT NULL
    AND i.upto > o.upto - o.units AND i.upto - i.units < o.upto
  WHERE NOT o.inflow GROUP BY ALL)
SELECT CAST(date_trunc('month', movement_date) AS DATE), warehouse_code, sku, sum(units), coalesce(sum(costed), 0), coalesce(sum(cost), 0)
FROM flows LEFT JOIN costs USING (warehouse_code, sku, source_ref)
WHERE transaction_type = 'SHIPMENT' AND NOT inflow GROUP BY ALL
