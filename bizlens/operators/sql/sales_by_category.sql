WITH q AS (
  SELECT DISTINCT * FROM sales_orders
  WHERE order_date BETWEEN DATE '2026-04-01' AND DATE '2026-06-15'
    AND coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') <> 'cancelled'
),
l AS (SELECT DISTINCT * FROM order_lines)
SELECT p.category, count(DISTINCT l.order_id) AS order_count, sum(l.quantity) AS total_quantity,
       sum(l.quantity * l.unit_price * (1 - l.discount_rate)) AS total_amount
FROM l JOIN q ON q.order_id = l.order_id JOIN catalog_products p ON p.product_id = l.product_id
GROUP BY p.category
ORDER BY total_amount DESC, p.category
LIMIT 10
