SELECT prefecture, count(*) AS customer_count FROM customer_accounts GROUP BY prefecture
