-- on loaded_tables
-- Expected result of receipt_quality_by_supplier on the loaded tables.
SELECT supplier_name, sum(quantity_accepted) AS accepted_units, sum(quantity_damaged) AS damaged_units,
  sum(quantity_rejected) AS rejected_units FROM rec GROUP BY supplier_name
