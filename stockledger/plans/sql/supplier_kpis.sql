-- on loaded_tables
-- Expected result of supplier_kpis on the loaded tables.
, perf AS (
  SELECT s.supplier_name, s.lead_time_days, count(o.po_number) AS n,
    sum(o.expected_delivery_date - o.order_date) AS dsum, count(o.expected_delivery_date - o.order_date) AS dn, sum(v.value) AS value
  FROM suppliers s
  LEFT JOIN (SELECT o.*, coalesce(c.n_lines, 1) AS w FROM orders o LEFT JOIN (SELECT po_number, count(*) AS n_lines FROM lines GROUP BY 1) c USING (po_number)) o
    ON o.supplier_name = s.supplier_name
  LEFT JOIN (SELECT po_number, sum(quantity_ordered * unit_cost) AS value FROM lines GROUP BY 1) v ON v.po_number = o.po_number
  GROUP BY s.supplier_name, s.lead_time_days),
wperf AS (
  SELECT s.supplier_name, s.lead_time_days,
    sum((o.expected_delivery_date - o.order_date) * o.w) AS ws, sum(CASE WHEN o.expected_delivery_date IS NOT NULL THEN o.w END) AS wn
  FROM suppliers s LEFT JOIN (SELECT o.*, coalesce(c.n_lines, 1) AS w FROM orders o LEFT JOIN (SELECT po_number, count(*) AS n_lines FROM lines GROUP BY 1) c USING (po_number)) o
    ON o.supplier_name = s.supplier_name
  GROUP BY s.supplier_name, s.lead_time_days)
SELECT count(*) AS total_suppliers,
  avg(CASE WHEN w.wn > 0 THEN sign(w.ws - w.lead_time_days * w.wn) * ((20 * abs(w.ws - w.lead_time_days * w.wn) + w.wn) // (2 * w.wn)) / 10.0 END) AS avg_lead_time_variance,
  sum(p.n) AS total_purchase_orders, sum(p.value) AS total_po_value
FROM perf p JOIN wperf w USING (supplier_name)
