WITH q AS (
WITH s AS (SELECT DISTINCT * FROM stock_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots))
  SELECT p.product_code, p.product_name, p.category, p.unit, p.unit_price, w.warehouse_name,
         w.location AS warehouse_location, s.snapshot_date, s.quantity_on_hand, s.quantity_reserved,
         s.quantity_on_hand - s.quantity_reserved AS quantity_available
  FROM s
  JOIN catalog_products p ON p.product_id = s.product_id AND p.is_active
  JOIN warehouse_sites w ON w.warehouse_id = s.warehouse_id
  WHERE s.quantity_on_hand - s.quantity_reserved > 0
)
SELECT category, sum(coalesce(quantity_on_hand, 0)) AS total_on_hand,
       sum(coalesce(quantity_available, 0)) AS total_available, count(*) AS item_count
FROM q GROUP BY category
