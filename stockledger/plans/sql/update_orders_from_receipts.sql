-- on loaded_tables
, received AS (
  SELECT l.po_number, quantity_ordered, quantity_received, coalesce((SELECT sum(quantity_accepted) FROM receipts r
    WHERE r.po_number = l.po_number AND r.sku = l.sku), 0) AS accepted FROM lines l),
per_order AS (
  SELECT po_number, count(*) FILTER (WHERE least(accepted, quantity_ordered) <> quantity_received) AS lines_changed,
    sum(quantity_ordered - least(accepted, quantity_ordered)) AS outstanding, sum(greatest(accepted - quantity_ordered, 0)) AS excess,
    sum(least(accepted, quantity_ordered)) AS units FROM received GROUP BY 1)
SELECT po_number, po_status, CASE WHEN po_status = 'Cancelled' OR units IS NULL THEN po_status WHEN outstanding = 0 THEN 'Fully Received'
    WHEN units = 0 THEN 'Open' ELSE 'Partially Received' END,
  coalesce(lines_changed, 0), coalesce(outstanding, 0), coalesce(excess, 0)
FROM orders LEFT JOIN per_order USING (po_number)
