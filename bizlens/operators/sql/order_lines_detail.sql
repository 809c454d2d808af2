SELECT l.item_id, o.order_number, l.line_number, p.product_code, p.product_name, l.quantity,
       l.unit_price, l.discount_rate, l.quantity * l.unit_price * (1 - l.discount_rate) AS line_amount
FROM (SELECT DISTINCT * FROM order_lines) l
JOIN (SELECT DISTINCT order_id, order_number FROM sales_orders) o ON o.order_id = l.order_id
JOIN catalog_products p ON p.product_id = l.product_id
