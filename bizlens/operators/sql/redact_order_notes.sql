SELECT DISTINCT order_id, regexp_replace(regexp_replace(notes, '[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}', '***@***.***', 'g'),
                      '0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}', '***-****-****', 'g') AS notes
FROM sales_orders
