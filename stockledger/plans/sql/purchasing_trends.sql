-- on loaded_tables
-- Expected result of purchasing_trends on the loaded tables.
, monthly AS (
  SELECT o.supplier_name, date_trunc('month', o.order_date) AS order_month, sum(l.quantity_ordered * l.unit_cost) AS spend,
         sum(l.quantity_ordered) AS units
  FROM lines l JOIN orders o USING (po_number) GROUP BY ALL)
SELECT m.supplier_name, CAST(m.order_month AS DATE) AS order_month, m.spend, m.units,
  CASE WHEN m.units <> 0 THEN CAST(m.spend AS DOUBLE) / m.units END AS avg_unit_cost, p.spend AS prev_month_spend,
  CASE WHEN p.spend <> 0 THEN 100 * CAST(m.spend - p.spend AS DOUBLE) / CAST(p.spend AS DOUBLE) END AS spend_change_pct
FROM monthly m LEFT JOIN monthly p ON p.supplier_name = m.supplier_name AND p.order_month = m.order_month - INTERVAL 1 MONTH
