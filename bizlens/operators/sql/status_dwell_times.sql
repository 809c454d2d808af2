WITH h AS (SELECT DISTINCT * FROM order_status_log),
s AS (
  SELECT CASE WHEN status = '受付' OR lower(status) = 'pending' THEN '受付'
              WHEN status = '処理中' OR lower(status) = 'processing' THEN '処理中'
              WHEN status = '出荷済' OR lower(status) = 'shipped' THEN '出荷済'
              WHEN status = '完了' OR lower(status) = 'completed' THEN '完了'
              WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'キャンセル'
              ELSE status END AS status,
         (epoch_us(lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id))
          - epoch_us(changed_at)) / 3600000000.0 AS hours
  FROM h
),
k AS (
  SELECT status, hours, row_number() OVER (PARTITION BY status ORDER BY hours) AS rn,
         count(*) OVER (PARTITION BY status) AS n
  FROM s WHERE hours IS NOT NULL
)
SELECT status, n AS stays,
       min(hours) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_hours,
       min(hours) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_hours
FROM k GROUP BY status, n
