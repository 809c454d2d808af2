SELECT product_id, product_code, product_name, category, unit_price, unit
FROM catalog_products
WHERE category = '電子機器' AND unit_price BETWEEN 10000 AND 100000 AND is_active
