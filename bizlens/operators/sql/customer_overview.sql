WITH l AS (
  SELECT customer_id, order_number, order_date, status,
         row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC, order_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM sales_orders)
),
o AS (SELECT DISTINCT * FROM sales_orders WHERE coalesce(CASE WHEN status = '受付' OR lower(status) = 'pending' THEN 'pending'
     WHEN status = '処理中' OR lower(status) = 'processing' THEN 'processing'
     WHEN status = '出荷済' OR lower(status) = 'shipped' THEN 'shipped'
     WHEN status = '完了' OR lower(status) = 'completed' THEN 'completed'
     WHEN status = 'キャンセル' OR lower(status) = 'cancelled' THEN 'cancelled' END, '') IN ('pending', 'processing')),
a AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS amt FROM o GROUP BY customer_id)
SELECT c.customer_id, c.customer_code, c.company_name, c.sales_rep_name,
       CASE WHEN c.contact_name IS NULL OR c.contact_name = '' THEN NULL
     WHEN len(list_filter(regexp_split_to_array(c.contact_name, '[\s\x{85}\p{Z}]+'), lambda x: x <> '')) >= 2
       THEN list_filter(regexp_split_to_array(c.contact_name, '[\s\x{85}\p{Z}]+'), lambda x: x <> '')[1] || ' ***'
     WHEN length(c.contact_name) > 1 THEN left(c.contact_name, 1) || ' ***'
     ELSE '***' END AS contact_name,
       CASE WHEN c.contact_email IS NULL OR c.contact_email = '' THEN c.contact_email
     WHEN regexp_matches(c.contact_email, '^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})')
       THEN left(regexp_extract(c.contact_email, '^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})', 1), 1) || '*****'
            || regexp_extract(c.contact_email, '^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})', 2)
     ELSE '***@***.***' END AS contact_email,
       CASE WHEN c.phone IS NULL OR c.phone = '' THEN NULL
     ELSE array_to_string(list_transform(range(1, length(c.phone) + 1), lambda i:
       CASE WHEN regexp_matches(substring(c.phone, i, 1), '^\p{Nd}$')
             AND length(regexp_replace(left(c.phone, i), '[^\p{Nd}]', '', 'g'))
                 <= length(regexp_replace(c.phone, '[^\p{Nd}]', '', 'g')) - 4
            THEN '*' ELSE substring(c.phone, i, 1) END), '') END AS phone,
       l.order_number AS latest_order_number, l.order_date AS latest_order_date, l.status AS latest_status,
       coalesce(a.n, 0) AS open_orders, coalesce(a.amt, 0) AS open_amount,
       c.credit_limit - coalesce(a.amt, 0) AS headroom
FROM customer_accounts c
LEFT JOIN l ON l.customer_id = c.customer_id AND l.rn = 1
LEFT JOIN a ON a.customer_id = c.customer_id
