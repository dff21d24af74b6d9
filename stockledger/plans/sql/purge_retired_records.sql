-- on loaded_tables
, cancelled AS (
  SELECT po_number, (SELECT count(*) FROM receipts r WHERE r.po_number = o.po_number) AS n FROM orders o WHERE po_status = 'Cancelled'),
requested AS (
  SELECT 'purchase_orders' AS table_name, po_number AS record_key, n FROM cancelled
  UNION ALL
  SELECT 'suppliers', supplier_name, (SELECT count(*) FROM orders o WHERE o.supplier_name = s.supplier_name
    AND o.po_number NOT IN (SELECT po_number FROM cancelled WHERE n = 0))
  FROM suppliers s WHERE supplier_status = 'Inactive'
  UNION ALL
  SELECT 'departments', department_name, (SELECT count(*) FROM employees e WHERE e.department_name = d.department_name
    AND coalesce(employee_status, 'Active') NOT IN ('Inactive', 'Retired'))
  FROM departments d WHERE department_status = 'Inactive'
  UNION ALL
  SELECT 'employees', employee_number, 0 FROM employees WHERE employee_status IN ('Inactive', 'Retired'))
SELECT table_name, record_key, CASE WHEN n = 0 THEN 'deleted' ELSE 'blocked' END, n FROM requested
