WITH o AS (
  SELECT DISTINCT * FROM sales_orders
  WHERE order_date BETWEEN DATE '2025-06-15' AND DATE '2026-06-15'
    AND coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') <> 'cancelled'
),
a AS (
  SELECT customer_id, count(*) AS n, sum(total_amount) AS amt, max(order_date) AS latest,
         count(*) FILTER (WHERE coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') IN ('pending', 'processing')) AS po,
         sum(total_amount) FILTER (WHERE coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') IN ('pending', 'processing')) AS pa
  FROM o GROUP BY customer_id
)
SELECT c.customer_id, c.customer_code, c.company_name, c.prefecture, c.sales_rep_name,
       coalesce(a.n, 0) AS order_count, coalesce(a.amt, 0) AS total_amount, a.latest AS latest_order_date,
       coalesce(a.po, 0) AS pending_orders, coalesce(a.pa, 0) AS pending_amount
FROM customer_accounts c LEFT JOIN a ON a.customer_id = c.customer_id
