SELECT c.company_name, sum(o.total_amount) AS total_amount
FROM (SELECT DISTINCT * FROM sales_orders) o JOIN customer_accounts c ON c.customer_id = o.customer_id
GROUP BY c.company_name
