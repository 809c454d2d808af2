WITH o AS (SELECT DISTINCT * FROM sales_orders)
SELECT CASE CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END
         WHEN 'pending' THEN '受付' WHEN 'processing' THEN '処理中' WHEN 'shipped' THEN '出荷済'
         WHEN 'completed' THEN '完了' WHEN 'cancelled' THEN 'キャンセル' ELSE status END AS status,
       count(*) AS order_count, sum(total_amount) AS total_amount
FROM o GROUP BY 1
