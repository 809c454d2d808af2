WITH h AS (SELECT DISTINCT * FROM order_status_log),
p AS (
  SELECT order_id, change_id, changed_at, status AS to_status,
         lag(status) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS from_status,
         row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS pos
  FROM h
),
k AS (
  SELECT *, CASE WHEN from_status = '受付' OR lower(from_status) = 'pending' THEN 'pending'
          WHEN from_status = '処理中' OR lower(from_status) = 'processing' THEN 'processing'
          WHEN from_status = '出荷済' OR lower(from_status) = 'shipped' THEN 'shipped'
          WHEN from_status = '完了' OR lower(from_status) = 'completed' THEN 'completed'
          WHEN from_status = 'キャンセル' OR lower(from_status) = 'cancelled' THEN 'cancelled' END AS a,
         CASE WHEN to_status = '受付' OR lower(to_status) = 'pending' THEN 'pending'
          WHEN to_status = '処理中' OR lower(to_status) = 'processing' THEN 'processing'
          WHEN to_status = '出荷済' OR lower(to_status) = 'shipped' THEN 'shipped'
          WHEN to_status = '完了' OR lower(to_status) = 'completed' THEN 'completed'
          WHEN to_status = 'キャンセル' OR lower(to_status) = 'cancelled' THEN 'cancelled' END AS b
  FROM p WHERE pos > 1
)
SELECT order_id, change_id, from_status, to_status, changed_at
FROM k
WHERE NOT coalesce((a = 'pending' AND b = 'processing') OR (a = 'processing' AND b = 'shipped')
                   OR (a = 'shipped' AND b = 'completed') OR (a = 'pending' AND b = 'cancelled')
                   OR (a = 'processing' AND b = 'cancelled'), false)
