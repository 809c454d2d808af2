SELECT DISTINCT inventory_id, quantity_on_hand - quantity_reserved AS quantity_available
FROM stock_snapshots
