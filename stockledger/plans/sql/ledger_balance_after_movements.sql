-- on loaded_tables
SELECT warehouse_code, sku, sum(quantity_delta) AS quantity_on_hand, any_value(bin_location) AS bin_location, sum(quantity_delta) < 0 AS below_zero
FROM full_ledger LEFT JOIN master_balances USING (warehouse_code, sku)
GROUP BY warehouse_code, sku
