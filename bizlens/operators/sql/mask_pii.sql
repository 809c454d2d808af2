SELECT customer_id, customer_code,
       CASE WHEN contact_name IS NULL OR contact_name = '' THEN NULL
     WHEN len(list_filter(regexp_split_to_array(contact_name, '[\s\x{85}\p{Z}]+'), lambda x: x <> '')) >= 2
       THEN list_filter(regexp_split_to_array(contact_name, '[\s\x{85}\p{Z}]+'), lambda x: x <> '')[1] || ' ***'
     WHEN length(contact_name) > 1 THEN left(contact_name, 1) || ' ***'
     ELSE '***' END AS contact_name,
       CASE WHEN contact_email IS NULL OR contact_email = '' THEN contact_email
     WHEN regexp_matches(contact_email, '^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})')
       THEN left(regexp_extract(contact_email, '^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})', 1), 1) || '*****'
            || regexp_extract(contact_email, '^([A-Za-z0-9._%+-]+)(@[A-Za-z0-9.-]+\.[A-Za-z]{2,})', 2)
     ELSE '***@***.***' END AS contact_email,
       CASE WHEN phone IS NULL OR phone = '' THEN NULL
     ELSE array_to_string(list_transform(range(1, length(phone) + 1), lambda i:
       CASE WHEN regexp_matches(substring(phone, i, 1), '^\p{Nd}$')
             AND length(regexp_replace(left(phone, i), '[^\p{Nd}]', '', 'g'))
                 <= length(regexp_replace(phone, '[^\p{Nd}]', '', 'g')) - 4
            THEN '*' ELSE substring(phone, i, 1) END), '') END AS phone,
       prefecture, sales_rep_name
FROM customer_accounts
