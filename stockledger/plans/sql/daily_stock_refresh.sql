-- on loaded_tables
-- Expected result of daily_stock_refresh on the loaded tables.
SELECT warehouse_name, product_name, sku, quantity_on_hand, safety_stock_level,
  safety_stock_level - quantity_on_hand AS units_below_safety_stock FROM inv WHERE is_at_stockout_risk
