SELECT snapshot_date, count(*) AS "rows", sum(quantity_on_hand) AS total_on_hand,
       sum(quantity_reserved) AS total_reserved, sum(quantity_on_hand - quantity_reserved) AS total_available
FROM (SELECT DISTINCT * FROM stock_snapshots)
GROUP BY snapshot_date
