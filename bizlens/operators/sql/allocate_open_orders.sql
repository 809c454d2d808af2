WITH held AS (
  SELECT product_id, greatest(sum(quantity_on_hand), 0) AS stock FROM (SELECT DISTINCT * FROM stock_snapshots)
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots) GROUP BY product_id
),
l AS (
  SELECT l.*, o.required_date, coalesce(h.stock, 0) AS stock
  FROM (SELECT DISTINCT * FROM order_lines WHERE quantity > 0) l
  JOIN (SELECT DISTINCT * FROM sales_orders) o USING (order_id) LEFT JOIN held h USING (product_id)
  WHERE lower(o.status) IN ('受付', '処理中', 'pending', 'processing')
),
a AS (
  SELECT *, greatest(0, least(quantity, stock - (sum(quantity) OVER (
    PARTITION BY product_id ORDER BY required_date NULLS LAST, order_id, item_id ROWS UNBOUNDED PRECEDING) - quantity))) AS allocated
  FROM l
)
SELECT item_id, order_id, product_id, quantity, allocated, bool_and(allocated = quantity) OVER (PARTITION BY order_id) FROM a
