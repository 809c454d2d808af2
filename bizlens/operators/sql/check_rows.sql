SELECT DISTINCT * FROM (
SELECT 'catalog_products' AS table_name, 'not_null:product_id' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE product_id IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:product_code' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE product_code IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:product_name' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE product_name IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:category' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE category IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:unit_price' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE unit_price IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:unit' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE unit IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:is_active' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE is_active IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:created_at' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE created_at IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'not_null:updated_at' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE updated_at IS NULL
UNION ALL
SELECT 'catalog_products' AS table_name, 'max_length:product_code' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE length(product_code) > 50
UNION ALL
SELECT 'catalog_products' AS table_name, 'max_length:product_name' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE length(product_name) > 200
UNION ALL
SELECT 'catalog_products' AS table_name, 'max_length:category' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE length(category) > 100
UNION ALL
SELECT 'catalog_products' AS table_name, 'max_length:unit' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE length(unit) > 20
UNION ALL
SELECT 'catalog_products' AS table_name, 'max_length:supplier_name' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE length(supplier_name) > 200
UNION ALL
SELECT 'catalog_products' AS table_name, 'price_nonnegative' AS rule, CAST(product_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM catalog_products) WHERE unit_price < 0
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'not_null:warehouse_id' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE warehouse_id IS NULL
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'not_null:warehouse_code' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE warehouse_code IS NULL
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'not_null:warehouse_name' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE warehouse_name IS NULL
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'not_null:location' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE location IS NULL
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'not_null:is_active' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE is_active IS NULL
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'not_null:created_at' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE created_at IS NULL
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'max_length:warehouse_code' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE length(warehouse_code) > 20
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'max_length:warehouse_name' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE length(warehouse_name) > 200
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'max_length:location' AS rule, CAST(warehouse_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM warehouse_sites) WHERE length(location) > 200
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:inventory_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE inventory_id IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:product_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE product_id IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:warehouse_id' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE warehouse_id IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:snapshot_date' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE snapshot_date IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:quantity_on_hand' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE quantity_on_hand IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:quantity_reserved' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE quantity_reserved IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'not_null:last_updated_at' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE last_updated_at IS NULL
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'stock_nonnegative' AS rule, CAST(inventory_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM stock_snapshots) WHERE quantity_on_hand < 0 OR quantity_reserved < 0
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:customer_id' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE customer_id IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:customer_code' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE customer_code IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:company_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE company_name IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:credit_limit' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE credit_limit IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:is_active' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE is_active IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:created_at' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE created_at IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'not_null:updated_at' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE updated_at IS NULL
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:customer_code' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(customer_code) > 20
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:company_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(company_name) > 200
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:contact_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(contact_name) > 100
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:contact_email' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(contact_email) > 254
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:phone' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(phone) > 20
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:prefecture' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(prefecture) > 10
UNION ALL
SELECT 'customer_accounts' AS table_name, 'max_length:sales_rep_name' AS rule, CAST(customer_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM customer_accounts) WHERE length(sales_rep_name) > 100
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:order_id' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_id IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:order_number' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_number IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:customer_id' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE customer_id IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:order_date' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_date IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:status' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE status IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:total_amount' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE total_amount IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:created_at' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE created_at IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'not_null:updated_at' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE updated_at IS NULL
UNION ALL
SELECT 'sales_orders' AS table_name, 'max_length:order_number' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE length(order_number) > 30
UNION ALL
SELECT 'sales_orders' AS table_name, 'max_length:status' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE length(status) > 20
UNION ALL
SELECT 'sales_orders' AS table_name, 'max_length:notes' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE length(notes) > 500
UNION ALL
SELECT 'sales_orders' AS table_name, 'status_known' AS rule, CAST(order_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM sales_orders) WHERE status IS NOT NULL AND (CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
          WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
          WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
          WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
          WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END) IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:item_id' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE item_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:order_id' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE order_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:line_number' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE line_number IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:product_id' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:quantity' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:unit_price' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE unit_price IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'not_null:discount_rate' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE discount_rate IS NULL
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity_positive' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity <= 0
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_range' AS rule, CAST(item_id AS VARCHAR) AS row_key
FROM (SELECT DISTINCT * FROM order_lines) WHERE discount_rate < 0 OR discount_rate > 0.5
)
