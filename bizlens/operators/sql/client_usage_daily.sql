WITH g AS (
  SELECT DISTINCT log_id, ts, coalesce(nullif(client_id, ''), client_ip) AS client_key, client_ip,
         status_code, content_length
  FROM service_logs WHERE layer = 'gateway'
)
SELECT client_key, CAST(ts AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE status_code >= 400) AS failures,
       count(*) FILTER (WHERE status_code = 429) AS throttled,
       coalesce(sum(content_length), 0) AS bytes, count(DISTINCT client_ip) AS distinct_ips
FROM g GROUP BY 1, 2
