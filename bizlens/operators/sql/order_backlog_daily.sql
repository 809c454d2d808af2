WITH days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-06-15', INTERVAL 1 DAY)) AS DATE) AS day),
h AS (
  SELECT order_id, lower(status) AS status, changed_at,
         lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at, change_id) AS until
  FROM (SELECT DISTINCT * FROM order_status_log)
),
s AS (
  SELECT h.*, total_amount, status IN ('受付', 'pending') AS pending
  FROM h JOIN (SELECT DISTINCT order_id, total_amount FROM sales_orders) USING (order_id)
  WHERE h.status IN ('受付', '処理中', 'pending', 'processing')
)
SELECT day, count(*) FILTER (pending), count(*) FILTER (NOT pending), coalesce(sum(total_amount), 0)
FROM days LEFT JOIN s ON CAST(changed_at AS DATE) <= day AND (until IS NULL OR CAST(until AS DATE) > day)
GROUP BY day
