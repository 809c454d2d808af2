SELECT customer_id, order_id, order_date, total_amount,
       sum(total_amount) OVER (PARTITION BY customer_id ORDER BY order_date, order_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total
FROM (SELECT DISTINCT * FROM sales_orders WHERE coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') <> 'cancelled')
