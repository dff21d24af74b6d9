-- on loaded_tables
-- Expected result of post_stock_movements on the loaded tables.
SELECT * FROM movements_posted
