WITH q AS (
  SELECT DISTINCT * FROM sales_orders
  WHERE order_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-15'
    AND coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') <> 'cancelled'
)
SELECT c.company_name, c.customer_code, count(DISTINCT q.order_id) AS order_count,
       sum(q.total_amount) AS total_amount
FROM q JOIN customer_accounts c ON c.customer_id = q.customer_id
GROUP BY c.company_name, c.customer_code
ORDER BY total_amount DESC, c.customer_code, c.company_name
LIMIT 10
