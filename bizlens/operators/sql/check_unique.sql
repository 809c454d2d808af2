SELECT 'catalog_products' AS table_name, 'product_id' AS key_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM catalog_products) WHERE product_id IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'catalog_products' AS table_name, 'product_code' AS key_name, lower(rtrim(product_code)) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM catalog_products) WHERE product_code IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'warehouse_id' AS key_name, CAST(warehouse_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE warehouse_id IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'warehouse_code' AS key_name, lower(rtrim(warehouse_code)) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE warehouse_code IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'inventory_id' AS key_name, CAST(inventory_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE inventory_id IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'product_id|warehouse_id|snapshot_date' AS key_name, CAST(product_id AS VARCHAR) || '|' || CAST(warehouse_id AS VARCHAR) || '|' || strftime(snapshot_date, '%Y-%m-%d') AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND snapshot_date IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_id' AS key_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE customer_id IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_code' AS key_name, lower(rtrim(customer_code)) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE customer_code IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS key_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_id IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_number' AS key_name, lower(rtrim(order_number)) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_number IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines' AS table_name, 'item_id' AS key_name, CAST(item_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM order_lines) WHERE item_id IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id|line_number' AS key_name, CAST(order_id AS VARCHAR) || '|' || CAST(line_number AS VARCHAR) AS key_value, count(*) AS row_count
FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NOT NULL AND line_number IS NOT NULL
GROUP BY 3 HAVING count(*) >= 2
