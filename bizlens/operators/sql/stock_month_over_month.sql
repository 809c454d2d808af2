WITH d AS (
  SELECT max(snapshot_date) AS sd FROM stock_snapshots GROUP BY date_trunc('month', snapshot_date)
),
s AS (SELECT DISTINCT * FROM stock_snapshots WHERE snapshot_date IN (SELECT sd FROM d)),
c AS (
  SELECT p.category, CAST(date_trunc('month', s.snapshot_date) AS DATE) AS month,
         sum(s.quantity_on_hand) AS total_on_hand
  FROM s JOIN catalog_products p ON p.product_id = s.product_id
  GROUP BY 1, 2
)
SELECT c.category, c.month, c.total_on_hand, c.total_on_hand - prev.total_on_hand AS change,
       CASE WHEN prev.total_on_hand <> 0
            THEN CAST((c.total_on_hand - prev.total_on_hand) * 100 AS DOUBLE) / CAST(prev.total_on_hand AS DOUBLE)
       END AS change_pct
FROM c LEFT JOIN c AS prev
  ON prev.category = c.category AND prev.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
