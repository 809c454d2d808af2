SELECT DISTINCT item_id, quantity * unit_price * (1 - discount_rate) AS line_amount
FROM order_lines
