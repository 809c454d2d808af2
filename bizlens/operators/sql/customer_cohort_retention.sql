WITH o AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m FROM sales_orders
  WHERE order_date <= DATE '2026-06-15' AND NOT coalesce(status = 'キャンセル' OR lower(status) = 'cancelled', false)
),
f AS (SELECT customer_id, min(m) AS c FROM o GROUP BY ALL),
s AS (SELECT c, count(*) AS n FROM f GROUP BY c)
SELECT CAST(f.c AS DATE) AS cohort_month, CAST(date_diff('month', f.c, o.m) AS INT) AS months_since, any_value(s.n) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(s.n) AS retention
FROM o JOIN f USING (customer_id) JOIN s ON s.c = f.c GROUP BY f.c, o.m
