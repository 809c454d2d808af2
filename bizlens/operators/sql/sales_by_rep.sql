WITH o AS (
  SELECT DISTINCT * FROM sales_orders
  WHERE order_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-15'
    AND coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') <> 'cancelled'
),
a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS amt FROM o GROUP BY customer_id)
SELECT c.sales_rep_name, count(*) AS customer_count, coalesce(sum(a.n), 0) AS order_count,
       coalesce(sum(a.amt), 0) AS sales_amount
FROM customer_accounts c LEFT JOIN a ON a.customer_id = c.customer_id
GROUP BY c.sales_rep_name
