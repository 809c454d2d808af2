WITH p AS (SELECT DISTINCT snapshot_date, product_id, warehouse_id FROM stock_snapshots),
d AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev
  FROM (SELECT DISTINCT snapshot_date FROM stock_snapshots)
),
present AS (SELECT snapshot_date, count(*) AS n FROM p GROUP BY 1),
dropped AS (
  SELECT d.snapshot_date, count(*) AS n FROM d JOIN p a ON a.snapshot_date = d.prev
  WHERE NOT EXISTS (SELECT 1 FROM p b WHERE b.snapshot_date = d.snapshot_date
                    AND b.product_id = a.product_id AND b.warehouse_id = a.warehouse_id)
  GROUP BY 1
),
added AS (
  SELECT d.snapshot_date, count(*) AS n FROM d JOIN p a ON a.snapshot_date = d.snapshot_date
  WHERE d.prev IS NULL OR NOT EXISTS (SELECT 1 FROM p b WHERE b.snapshot_date = d.prev
                    AND b.product_id = a.product_id AND b.warehouse_id = a.warehouse_id)
  GROUP BY 1
)
SELECT d.snapshot_date, coalesce(present.n, 0) AS pairs_present, coalesce(dropped.n, 0) AS pairs_dropped,
       coalesce(added.n, 0) AS pairs_added
FROM d LEFT JOIN present USING (snapshot_date) LEFT JOIN dropped USING (snapshot_date)
LEFT JOIN added USING (snapshot_date)
