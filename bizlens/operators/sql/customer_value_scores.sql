WITH c AS (
  SELECT customer_id, max(order_date) AS last_order_date, count(*) AS order_count, sum(total_amount) AS total_amount
  FROM (SELECT DISTINCT * FROM sales_orders)
  WHERE order_date BETWEEN DATE '2025-06-15' AND DATE '2026-06-15'
    AND NOT coalesce(status = 'キャンセル' OR lower(status) = 'cancelled', false)
  GROUP BY customer_id
)
SELECT customer_id, last_order_date, order_count, total_amount,
       1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY total_amount) - 1) // count(*) OVER () AS value_score
FROM c
