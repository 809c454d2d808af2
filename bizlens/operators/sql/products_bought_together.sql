WITH held AS (
  SELECT DISTINCT order_id, product_id FROM order_lines JOIN sales_orders USING (order_id)
  WHERE lower(status) NOT IN ('キャンセル', 'cancelled')
),
n AS (SELECT count(DISTINCT order_id) AS n FROM held),
p AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id, b.product_id, count(*) AS together, any_value(pa.orders), any_value(pb.orders),
       count(*)::DOUBLE * any_value(n.n) / (any_value(pa.orders)::DOUBLE * any_value(pb.orders))
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN p pa ON pa.product_id = a.product_id JOIN p pb ON pb.product_id = b.product_id, n
GROUP BY a.product_id, b.product_id
