-- on loaded_tables
-- Expected result of top_received_skus on the loaded tables.
SELECT CAST(row_number() OVER (ORDER BY sum(quantity_accepted) DESC, sku) AS INTEGER) AS rank_position, sku,
  any_value(product_name) AS product_name, sum(quantity_accepted) AS accepted_units FROM rec GROUP BY sku
ORDER BY accepted_units DESC, sku LIMIT 20
