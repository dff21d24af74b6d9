-- on loaded_tables
-- Expected result of delete_with_dependents on the loaded tables.
SELECT o.po_number,
  CASE WHEN EXISTS (SELECT 1 FROM receipts r WHERE r.po_number = o.po_number) THEN 'blocked' ELSE 'deleted' END AS outcome,
  CASE WHEN EXISTS (SELECT 1 FROM receipts r WHERE r.po_number = o.po_number) THEN 0
       ELSE (SELECT count(*) FROM lines l WHERE l.po_number = o.po_number) END AS lines_removed
FROM orders o WHERE o.po_status = 'Cancelled'
