WITH daily AS (
  SELECT product_id, snapshot_date, sum(quantity_on_hand) AS on_hand
  FROM (SELECT DISTINCT * FROM stock_snapshots) GROUP BY product_id, snapshot_date
),
held AS (
  SELECT product_id, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, avg(on_hand) AS avg_on_hand
  FROM daily GROUP BY 1, 2
),
sold AS (
  SELECT l.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, sum(l.quantity) AS units_sold
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN (SELECT DISTINCT * FROM sales_orders
        WHERE NOT coalesce(status = 'キャンセル' OR lower(status) = 'cancelled', false)) o
    ON o.order_id = l.order_id
  GROUP BY 1, 2
)
SELECT h.product_id, h.month, h.avg_on_hand, coalesce(s.units_sold, 0) AS units_sold,
       CASE WHEN h.avg_on_hand > 0 THEN coalesce(s.units_sold, 0) / h.avg_on_hand END AS turnover
FROM held h LEFT JOIN sold s ON s.product_id = h.product_id AND s.month = h.month
