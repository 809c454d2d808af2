WITH s AS (SELECT DISTINCT * FROM stock_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots))
SELECT p.category, sum(s.quantity_on_hand) AS total_on_hand
FROM s JOIN catalog_products p ON p.product_id = s.product_id
GROUP BY p.category
