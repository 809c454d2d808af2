SELECT l.item_id, coalesce(l.unit_price, p.unit_price) AS unit_price,
       l.unit_price IS NULL AND p.unit_price IS NOT NULL AS priced_from_catalog,
       l.quantity * coalesce(l.unit_price, p.unit_price) * (1 - l.discount_rate) AS line_amount
FROM (SELECT DISTINCT * FROM order_lines) l LEFT JOIN catalog_products p ON p.product_id = l.product_id
