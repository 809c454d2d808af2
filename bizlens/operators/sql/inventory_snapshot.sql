SELECT DISTINCT inventory_id, product_id, warehouse_id, snapshot_date, quantity_on_hand,
       quantity_reserved, quantity_on_hand - quantity_reserved AS quantity_available, last_updated_at
FROM stock_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
