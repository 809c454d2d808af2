SELECT p.product_name, sum(l.quantity) AS total_qty,
       sum(l.quantity * l.unit_price * (1 - l.discount_rate)) AS total_amount
FROM (SELECT DISTINCT * FROM order_lines) l JOIN catalog_products p ON p.product_id = l.product_id
GROUP BY p.product_name
