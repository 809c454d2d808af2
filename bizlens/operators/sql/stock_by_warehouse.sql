WITH s AS (SELECT DISTINCT * FROM stock_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots))
SELECT w.warehouse_id, w.warehouse_code, w.warehouse_name, count(*) AS "rows",
       sum(s.quantity_on_hand) AS total_on_hand, sum(s.quantity_reserved) AS total_reserved,
       sum(s.quantity_on_hand - s.quantity_reserved) AS total_available
FROM s JOIN warehouse_sites w ON w.warehouse_id = s.warehouse_id
GROUP BY w.warehouse_id, w.warehouse_code, w.warehouse_name
