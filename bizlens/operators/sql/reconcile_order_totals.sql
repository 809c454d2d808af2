WITH o AS (SELECT DISTINCT order_id, order_number, total_amount FROM sales_orders),
l AS (SELECT DISTINCT * FROM order_lines),
t AS (
  SELECT order_id, round(coalesce(sum(quantity * unit_price * (1 - discount_rate)), 0), 2) AS lines_total
  FROM l GROUP BY order_id
)
SELECT o.order_id, o.order_number, o.total_amount, t.lines_total, o.total_amount - t.lines_total AS difference,
       CASE WHEN t.lines_total IS NULL THEN 'no_lines' ELSE 'mismatch' END AS issue
FROM o LEFT JOIN t ON t.order_id = o.order_id
WHERE t.lines_total IS NULL OR o.total_amount <> t.lines_total
