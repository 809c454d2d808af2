SELECT o.order_number, c.customer_code, c.company_name, c.prefecture, c.sales_rep_name,
       o.order_date, o.required_date, o.shipped_date, o.status, o.total_amount
FROM (SELECT DISTINCT * FROM sales_orders) o
JOIN customer_accounts c ON c.customer_id = o.customer_id
