SELECT order_date, prefecture, category, count(DISTINCT order_id) AS orders, sum(quantity) AS units,
       coalesce(sum(quantity * l.unit_price * (1 - discount_rate)), 0) AS amount
FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM sales_orders) o USING (order_id)
LEFT JOIN customer_accounts c USING (customer_id) LEFT JOIN catalog_products p USING (product_id)
WHERE lower(status) NOT IN ('キャンセル', 'cancelled')
GROUP BY ALL
