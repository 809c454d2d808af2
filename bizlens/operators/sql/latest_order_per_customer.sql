WITH l AS (
  SELECT customer_id, order_number, order_date, status,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM sales_orders)
)
SELECT c.customer_id, c.customer_code, c.company_name, c.sales_rep_name, l.order_number, l.order_date, l.status
FROM customer_accounts c JOIN l ON l.customer_id = c.customer_id AND l.rn = 1
