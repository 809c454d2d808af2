WITH s AS (
  SELECT DISTINCT * FROM stock_snapshots
  WHERE snapshot_date >= (SELECT max(snapshot_date) - INTERVAL 3 MONTH FROM stock_snapshots)
)
SELECT s.snapshot_date, p.category, p.product_name, sum(s.quantity_on_hand) AS total_on_hand,
       sum(s.quantity_on_hand - s.quantity_reserved) AS total_available
FROM s JOIN catalog_products p ON p.product_id = s.product_id AND p.is_active
GROUP BY s.snapshot_date, p.category, p.product_name
