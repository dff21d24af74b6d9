-- on loaded_tables
SELECT supplier_name, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(quantity_ordered) AS ordered_units,
  coalesce(sum(accepted), 0) AS accepted_units, coalesce(sum(accepted), 0) / sum(quantity_ordered) AS fill_rate
FROM lines JOIN orders USING (po_number)
LEFT JOIN (SELECT po_number, sku, sum(quantity_accepted) AS accepted FROM receipts GROUP BY ALL) USING (po_number, sku)
GROUP BY ALL
