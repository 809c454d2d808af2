SELECT DISTINCT log_id, regexp_replace(regexp_replace(message, '[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}', '***@***.***', 'g'),
                      '0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}', '***-****-****', 'g') AS message,
       regexp_replace(regexp_replace(dimensions, '[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}', '***@***.***', 'g'),
                      '0[0-9]{1,4}-[0-9]{1,4}-[0-9]{4}', '***-****-****', 'g') AS dimensions
FROM service_logs
