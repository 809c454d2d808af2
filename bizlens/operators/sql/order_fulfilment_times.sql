WITH o AS (
  SELECT DISTINCT * FROM sales_orders
  WHERE shipped_date IS NOT NULL
    AND (status IN ('出荷済', '完了') OR lower(status) IN ('shipped', 'completed'))
),
d AS (
  SELECT strftime(order_date, '%Y-%m') AS year_month, CAST(shipped_date - order_date AS INTEGER) AS days,
         row_number() OVER (PARTITION BY strftime(order_date, '%Y-%m') ORDER BY shipped_date - order_date) AS rn,
         count(*) OVER (PARTITION BY strftime(order_date, '%Y-%m')) AS n
  FROM o
)
SELECT year_month, n AS orders,
       min(days) FILTER (WHERE rn >= ceil(0.5 * n)) AS median_days,
       min(days) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_days,
       max(days) AS max_days
FROM d GROUP BY year_month, n
