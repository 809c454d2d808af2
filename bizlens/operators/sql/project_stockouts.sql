WITH s AS (SELECT max(snapshot_date) AS today FROM stock_snapshots),
o AS (
  SELECT DISTINCT order_id, greatest(coalesce(required_date, today), today) AS day FROM sales_orders, s
  WHERE lower(status) IN ('受付', '処理中', 'pending', 'processing')
    OR (lower(coalesce(status, '')) NOT IN ('キャンセル', 'cancelled') AND shipped_date > today)
),
came AS (
  SELECT purchase_line_id, sum(quantity_shipped) AS units FROM (SELECT DISTINCT * FROM supplier_shipments), s
  WHERE shipped_date <= today GROUP BY ALL
),
moves AS (
  SELECT product_id, today AS day, 0 AS held, 0 AS inc, 0 AS outg FROM catalog_products, s
  UNION ALL
  SELECT product_id, today, quantity_on_hand, 0, 0 FROM (SELECT DISTINCT * FROM stock_snapshots), s WHERE snapshot_date = today
  UNION ALL
  SELECT product_id, promised_date, 0, greatest(quantity_ordered - coalesce(units, 0), 0), 0
  FROM (SELECT DISTINCT * FROM purchase_lines) LEFT JOIN came USING (purchase_line_id), s WHERE promised_date >= today
  UNION ALL
  SELECT product_id, day, 0, 0, quantity FROM (SELECT DISTINCT * FROM order_lines) JOIN o USING (order_id) WHERE quantity > 0
),
b AS (SELECT *, sum(held + inc - outg) OVER (PARTITION BY product_id ORDER BY day) AS balance FROM moves)
SELECT product_id, sum(held)::BIGINT AS on_hand, sum(inc)::BIGINT AS incoming, sum(outg)::BIGINT AS outgoing,
  min(balance)::BIGINT AS lowest_balance, min(day) FILTER (balance < 0) AS shortage_date
FROM b WHERE product_id IN (SELECT product_id FROM catalog_products) GROUP BY product_id
