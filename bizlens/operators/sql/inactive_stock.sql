WITH s AS (
  SELECT DISTINCT * FROM stock_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
),
held AS (
  SELECT product_id, snapshot_date, sum(quantity_on_hand) AS on_hand FROM s
  GROUP BY product_id, snapshot_date HAVING sum(quantity_on_hand) > 0
),
recent AS (
  SELECT DISTINCT order_id FROM sales_orders
  WHERE order_date BETWEEN DATE '2026-06-15' - INTERVAL 90 DAY AND DATE '2026-06-15'
    AND NOT coalesce(status = 'キャンセル' OR lower(status) = 'cancelled', false)
),
sold AS (SELECT DISTINCT l.product_id FROM order_lines l JOIN recent USING (order_id))
SELECT p.product_id, p.product_code, p.product_name, p.category, h.snapshot_date, h.on_hand
FROM held h JOIN catalog_products p ON p.product_id = h.product_id AND p.is_active
WHERE h.product_id NOT IN (SELECT product_id FROM sold)
