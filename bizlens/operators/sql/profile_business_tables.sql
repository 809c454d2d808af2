SELECT 'catalog_products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, 0 AS empty_count, count(DISTINCT product_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'product_code' AS column_name, count(*) AS row_count, count(*) - count(product_code) AS null_count, count(*) FILTER (product_code = '') AS empty_count, count(DISTINCT product_code) AS distinct_count, max(length(product_code)) AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'product_name' AS column_name, count(*) AS row_count, count(*) - count(product_name) AS null_count, count(*) FILTER (product_name = '') AS empty_count, count(DISTINCT product_name) AS distinct_count, max(length(product_name)) AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'category' AS column_name, count(*) AS row_count, count(*) - count(category) AS null_count, count(*) FILTER (category = '') AS empty_count, count(DISTINCT category) AS distinct_count, max(length(category)) AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'unit_price' AS column_name, count(*) AS row_count, count(*) - count(unit_price) AS null_count, 0 AS empty_count, count(DISTINCT unit_price) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'unit' AS column_name, count(*) AS row_count, count(*) - count(unit) AS null_count, count(*) FILTER (unit = '') AS empty_count, count(DISTINCT unit) AS distinct_count, max(length(unit)) AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'supplier_name' AS column_name, count(*) AS row_count, count(*) - count(supplier_name) AS null_count, count(*) FILTER (supplier_name = '') AS empty_count, count(DISTINCT supplier_name) AS distinct_count, max(length(supplier_name)) AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, 0 AS empty_count, count(DISTINCT is_active) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, 0 AS empty_count, count(DISTINCT created_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'catalog_products' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, 0 AS empty_count, count(DISTINCT updated_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM catalog_products)
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'warehouse_id' AS column_name, count(*) AS row_count, count(*) - count(warehouse_id) AS null_count, 0 AS empty_count, count(DISTINCT warehouse_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM warehouse_sites)
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'warehouse_code' AS column_name, count(*) AS row_count, count(*) - count(warehouse_code) AS null_count, count(*) FILTER (warehouse_code = '') AS empty_count, count(DISTINCT warehouse_code) AS distinct_count, max(length(warehouse_code)) AS max_length FROM (SELECT DISTINCT * FROM warehouse_sites)
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'warehouse_name' AS column_name, count(*) AS row_count, count(*) - count(warehouse_name) AS null_count, count(*) FILTER (warehouse_name = '') AS empty_count, count(DISTINCT warehouse_name) AS distinct_count, max(length(warehouse_name)) AS max_length FROM (SELECT DISTINCT * FROM warehouse_sites)
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'location' AS column_name, count(*) AS row_count, count(*) - count(location) AS null_count, count(*) FILTER (location = '') AS empty_count, count(DISTINCT location) AS distinct_count, max(length(location)) AS max_length FROM (SELECT DISTINCT * FROM warehouse_sites)
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, 0 AS empty_count, count(DISTINCT is_active) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM warehouse_sites)
UNION ALL
SELECT 'warehouse_sites' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, 0 AS empty_count, count(DISTINCT created_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM warehouse_sites)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'inventory_id' AS column_name, count(*) AS row_count, count(*) - count(inventory_id) AS null_count, 0 AS empty_count, count(DISTINCT inventory_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, 0 AS empty_count, count(DISTINCT product_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'warehouse_id' AS column_name, count(*) AS row_count, count(*) - count(warehouse_id) AS null_count, 0 AS empty_count, count(DISTINCT warehouse_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'snapshot_date' AS column_name, count(*) AS row_count, count(*) - count(snapshot_date) AS null_count, 0 AS empty_count, count(DISTINCT snapshot_date) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'quantity_on_hand' AS column_name, count(*) AS row_count, count(*) - count(quantity_on_hand) AS null_count, 0 AS empty_count, count(DISTINCT quantity_on_hand) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'quantity_reserved' AS column_name, count(*) AS row_count, count(*) - count(quantity_reserved) AS null_count, 0 AS empty_count, count(DISTINCT quantity_reserved) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'stock_snapshots' AS table_name, 'last_updated_at' AS column_name, count(*) AS row_count, count(*) - count(last_updated_at) AS null_count, 0 AS empty_count, count(DISTINCT last_updated_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM stock_snapshots)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, 0 AS empty_count, count(DISTINCT customer_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'customer_code' AS column_name, count(*) AS row_count, count(*) - count(customer_code) AS null_count, count(*) FILTER (customer_code = '') AS empty_count, count(DISTINCT customer_code) AS distinct_count, max(length(customer_code)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'company_name' AS column_name, count(*) AS row_count, count(*) - count(company_name) AS null_count, count(*) FILTER (company_name = '') AS empty_count, count(DISTINCT company_name) AS distinct_count, max(length(company_name)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'contact_name' AS column_name, count(*) AS row_count, count(*) - count(contact_name) AS null_count, count(*) FILTER (contact_name = '') AS empty_count, count(DISTINCT contact_name) AS distinct_count, max(length(contact_name)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'contact_email' AS column_name, count(*) AS row_count, count(*) - count(contact_email) AS null_count, count(*) FILTER (contact_email = '') AS empty_count, count(DISTINCT contact_email) AS distinct_count, max(length(contact_email)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'phone' AS column_name, count(*) AS row_count, count(*) - count(phone) AS null_count, count(*) FILTER (phone = '') AS empty_count, count(DISTINCT phone) AS distinct_count, max(length(phone)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'prefecture' AS column_name, count(*) AS row_count, count(*) - count(prefecture) AS null_count, count(*) FILTER (prefecture = '') AS empty_count, count(DISTINCT prefecture) AS distinct_count, max(length(prefecture)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'sales_rep_name' AS column_name, count(*) AS row_count, count(*) - count(sales_rep_name) AS null_count, count(*) FILTER (sales_rep_name = '') AS empty_count, count(DISTINCT sales_rep_name) AS distinct_count, max(length(sales_rep_name)) AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'credit_limit' AS column_name, count(*) AS row_count, count(*) - count(credit_limit) AS null_count, 0 AS empty_count, count(DISTINCT credit_limit) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'is_active' AS column_name, count(*) AS row_count, count(*) - count(is_active) AS null_count, 0 AS empty_count, count(DISTINCT is_active) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, 0 AS empty_count, count(DISTINCT created_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'customer_accounts' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, 0 AS empty_count, count(DISTINCT updated_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM customer_accounts)
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, 0 AS empty_count, count(DISTINCT order_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_number' AS column_name, count(*) AS row_count, count(*) - count(order_number) AS null_count, count(*) FILTER (order_number = '') AS empty_count, count(DISTINCT order_number) AS distinct_count, max(length(order_number)) AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(*) - count(customer_id) AS null_count, 0 AS empty_count, count(DISTINCT customer_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'order_date' AS column_name, count(*) AS row_count, count(*) - count(order_date) AS null_count, 0 AS empty_count, count(DISTINCT order_date) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'required_date' AS column_name, count(*) AS row_count, count(*) - count(required_date) AS null_count, 0 AS empty_count, count(DISTINCT required_date) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'shipped_date' AS column_name, count(*) AS row_count, count(*) - count(shipped_date) AS null_count, 0 AS empty_count, count(DISTINCT shipped_date) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) - count(status) AS null_count, count(*) FILTER (status = '') AS empty_count, count(DISTINCT status) AS distinct_count, max(length(status)) AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'total_amount' AS column_name, count(*) AS row_count, count(*) - count(total_amount) AS null_count, 0 AS empty_count, count(DISTINCT total_amount) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'notes' AS column_name, count(*) AS row_count, count(*) - count(notes) AS null_count, count(*) FILTER (notes = '') AS empty_count, count(DISTINCT notes) AS distinct_count, max(length(notes)) AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) - count(created_at) AS null_count, 0 AS empty_count, count(DISTINCT created_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'sales_orders' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) - count(updated_at) AS null_count, 0 AS empty_count, count(DISTINCT updated_at) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM sales_orders)
UNION ALL
SELECT 'order_lines' AS table_name, 'item_id' AS column_name, count(*) AS row_count, count(*) - count(item_id) AS null_count, 0 AS empty_count, count(DISTINCT item_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(*) - count(order_id) AS null_count, 0 AS empty_count, count(DISTINCT order_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'line_number' AS column_name, count(*) AS row_count, count(*) - count(line_number) AS null_count, 0 AS empty_count, count(DISTINCT line_number) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(*) - count(product_id) AS null_count, 0 AS empty_count, count(DISTINCT product_id) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, count(*) AS row_count, count(*) - count(quantity) AS null_count, 0 AS empty_count, count(DISTINCT quantity) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, count(*) AS row_count, count(*) - count(unit_price) AS null_count, 0 AS empty_count, count(DISTINCT unit_price) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_rate' AS column_name, count(*) AS row_count, count(*) - count(discount_rate) AS null_count, 0 AS empty_count, count(DISTINCT discount_rate) AS distinct_count, NULL AS max_length FROM (SELECT DISTINCT * FROM order_lines)
