WITH t AS (
  SELECT DISTINCT 'catalog_products' AS table_name, 'product_code' AS column_name, product_id::VARCHAR AS row_key, product_code AS v FROM catalog_products
  UNION ALL
  SELECT DISTINCT 'catalog_products' AS table_name, 'product_name' AS column_name, product_id::VARCHAR AS row_key, product_name AS v FROM catalog_products
  UNION ALL
  SELECT DISTINCT 'catalog_products' AS table_name, 'category' AS column_name, product_id::VARCHAR AS row_key, category AS v FROM catalog_products
  UNION ALL
  SELECT DISTINCT 'catalog_products' AS table_name, 'unit' AS column_name, product_id::VARCHAR AS row_key, unit AS v FROM catalog_products
  UNION ALL
  SELECT DISTINCT 'catalog_products' AS table_name, 'supplier_name' AS column_name, product_id::VARCHAR AS row_key, supplier_name AS v FROM catalog_products
  UNION ALL
  SELECT DISTINCT 'warehouse_sites' AS table_name, 'warehouse_code' AS column_name, warehouse_id::VARCHAR AS row_key, warehouse_code AS v FROM warehouse_sites
  UNION ALL
  SELECT DISTINCT 'warehouse_sites' AS table_name, 'warehouse_name' AS column_name, warehouse_id::VARCHAR AS row_key, warehouse_name AS v FROM warehouse_sites
  UNION ALL
  SELECT DISTINCT 'warehouse_sites' AS table_name, 'location' AS column_name, warehouse_id::VARCHAR AS row_key, location AS v FROM warehouse_sites
  UNION ALL
  SELECT DISTINCT 'customer_accounts' AS table_name, 'customer_code' AS column_name, customer_id::VARCHAR AS row_key, customer_code AS v FROM customer_accounts
  UNION ALL
  SELECT DISTINCT 'customer_accounts' AS table_name, 'company_name' AS column_name, customer_id::VARCHAR AS row_key, company_name AS v FROM customer_accounts
  UNION ALL
  SELECT DISTINCT 'customer_accounts' AS table_name, 'prefecture' AS column_name, customer_id::VARCHAR AS row_key, prefecture AS v FROM customer_accounts
  UNION ALL
  SELECT DISTINCT 'customer_accounts' AS table_name, 'sales_rep_name' AS column_name, customer_id::VARCHAR AS row_key, sales_rep_name AS v FROM customer_accounts
  UNION ALL
  SELECT DISTINCT 'sales_orders' AS table_name, 'order_number' AS column_name, order_id::VARCHAR AS row_key, order_number AS v FROM sales_orders
  UNION ALL
  SELECT DISTINCT 'sales_orders' AS table_name, 'status' AS column_name, order_id::VARCHAR AS row_key, status AS v FROM sales_orders
  UNION ALL
  SELECT DISTINCT 'sales_orders' AS table_name, 'notes' AS column_name, order_id::VARCHAR AS row_key, notes AS v FROM sales_orders
  UNION ALL
  SELECT DISTINCT 'order_status_log' AS table_name, 'status' AS column_name, change_id::VARCHAR AS row_key, status AS v FROM order_status_log
  UNION ALL
  SELECT DISTINCT 'order_status_log' AS table_name, 'changed_by' AS column_name, change_id::VARCHAR AS row_key, changed_by AS v FROM order_status_log
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'log_id' AS column_name, log_id::VARCHAR AS row_key, log_id AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'layer' AS column_name, log_id::VARCHAR AS row_key, layer AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'category' AS column_name, log_id::VARCHAR AS row_key, category AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'operation' AS column_name, log_id::VARCHAR AS row_key, operation AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'client_id' AS column_name, log_id::VARCHAR AS row_key, client_id AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'client_ip' AS column_name, log_id::VARCHAR AS row_key, client_ip AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'message' AS column_name, log_id::VARCHAR AS row_key, message AS v FROM service_logs
  UNION ALL
  SELECT DISTINCT 'service_logs' AS table_name, 'dimensions' AS column_name, log_id::VARCHAR AS row_key, dimensions AS v FROM service_logs
),
c AS (
  SELECT table_name, column_name, row_key, len(regexp_extract_all(v, '[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}')) AS emails,
         len(regexp_extract_all(regexp_replace(v, '[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}', '***@***.***', 'g'),
                                '0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}')) AS phones
  FROM t
)
SELECT * FROM c WHERE emails > 0 OR phones > 0
