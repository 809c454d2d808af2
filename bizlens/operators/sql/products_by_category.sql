SELECT category, count(*) AS product_count FROM catalog_products GROUP BY category
