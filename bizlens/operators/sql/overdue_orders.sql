SELECT DISTINCT order_id, order_number, customer_id, required_date, status,
       CAST(DATE '2026-06-15' - required_date AS INTEGER) AS days_overdue
FROM sales_orders
WHERE required_date <= DATE '2026-06-15' AND shipped_date IS NULL
