WITH o AS (SELECT DISTINCT * FROM sales_orders),
h AS (SELECT DISTINCT * FROM order_status_log),
l AS (
  SELECT order_id, status, changed_at,
         row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM h
)
SELECT o.order_id, coalesce(l.status, o.status) AS status,
       CASE WHEN l.changed_at > o.updated_at THEN l.changed_at ELSE o.updated_at END AS updated_at
FROM o LEFT JOIN l ON l.order_id = o.order_id AND l.rn = 1
