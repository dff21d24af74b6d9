-- on loaded_tables
-- Expected result of inventory_value on the loaded tables.
, cost AS (SELECT sku, CAST(sum(quantity_ordered * unit_cost) AS DOUBLE) / sum(quantity_ordered) AS uc FROM lines GROUP BY sku),
pos AS (SELECT i.location_city, i.category, i.quantity_on_hand * c.uc AS v FROM inv i LEFT JOIN cost c USING (sku))
SELECT location_city, category, grouping(location_city) = 1 AS city_total, grouping(category) = 1 AS category_total,
  count(*) AS positions, sum(v) AS stock_value
FROM pos GROUP BY CUBE (location_city, category)
