SELECT DISTINCT 'stock_snapshots' AS table_name, 'stock_snapshots.product_id' AS rule, CAST(k.inventory_id AS VARCHAR) AS row_key
FROM stock_snapshots k WHERE NOT EXISTS (SELECT 1 FROM catalog_products WHERE catalog_products.product_id = k.product_id)
UNION ALL
SELECT DISTINCT 'stock_snapshots' AS table_name, 'stock_snapshots.warehouse_id' AS rule, CAST(k.inventory_id AS VARCHAR) AS row_key
FROM stock_snapshots k WHERE NOT EXISTS (SELECT 1 FROM warehouse_sites WHERE warehouse_sites.warehouse_id = k.warehouse_id)
UNION ALL
SELECT DISTINCT 'sales_orders' AS table_name, 'sales_orders.customer_id' AS rule, CAST(k.order_id AS VARCHAR) AS row_key
FROM sales_orders k WHERE NOT EXISTS (SELECT 1 FROM customer_accounts WHERE customer_accounts.customer_id = k.customer_id)
UNION ALL
SELECT DISTINCT 'order_lines' AS table_name, 'order_lines.order_id' AS rule, CAST(k.item_id AS VARCHAR) AS row_key
FROM order_lines k WHERE NOT EXISTS (SELECT 1 FROM sales_orders WHERE sales_orders.order_id = k.order_id)
UNION ALL
SELECT DISTINCT 'order_lines' AS table_name, 'order_lines.product_id' AS rule, CAST(k.item_id AS VARCHAR) AS row_key
FROM order_lines k WHERE NOT EXISTS (SELECT 1 FROM catalog_products WHERE catalog_products.product_id = k.product_id)
