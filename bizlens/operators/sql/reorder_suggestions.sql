WITH s AS (
  SELECT DISTINCT * FROM stock_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
),
a AS (SELECT product_id, sum(quantity_on_hand - quantity_reserved) AS available FROM s GROUP BY product_id),
sold AS (
  SELECT l.product_id, sum(l.quantity) AS units_sold
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN (SELECT DISTINCT * FROM sales_orders
        WHERE order_date BETWEEN DATE '2026-06-15' - INTERVAL 29 DAY AND DATE '2026-06-15'
          AND NOT coalesce(status = 'キャンセル' OR lower(status) = 'cancelled', false)) o
    ON o.order_id = l.order_id
  GROUP BY l.product_id HAVING sum(l.quantity) > 0
),
r AS (
  SELECT p.product_id, p.product_code, p.product_name, p.category, coalesce(a.available, 0) AS available, sold.units_sold,
         sold.units_sold / 30.0 AS daily_rate, coalesce(a.available, 0) / (sold.units_sold / 30.0) AS days_of_cover
  FROM sold LEFT JOIN a ON a.product_id = sold.product_id
  JOIN catalog_products p ON p.product_id = sold.product_id AND p.is_active
)
SELECT *, CAST(ceil(daily_rate * 28 - available) AS BIGINT) AS suggested_quantity
FROM r WHERE days_of_cover < 14
