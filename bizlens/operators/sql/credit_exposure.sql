WITH o AS (SELECT DISTINCT * FROM sales_orders WHERE coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') IN ('pending', 'processing')),
a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS amt FROM o GROUP BY customer_id)
SELECT c.customer_id, c.customer_code, c.credit_limit, coalesce(a.amt, 0) AS open_amount,
       c.credit_limit - coalesce(a.amt, 0) AS headroom, coalesce(a.amt, 0) > c.credit_limit AS over_limit
FROM customer_accounts c LEFT JOIN a ON a.customer_id = c.customer_id
