WITH g AS (
  SELECT DISTINCT log_id, ts, coalesce(nullif(client_id, ''), client_ip) AS client_key, client_ip,
         status_code, content_length
  FROM service_logs WHERE layer = 'gateway'
)
SELECT client_key, to_timestamp(floor(epoch(ts) / 60) * 60) AS period_start, count(*) AS requests,
       count(*) FILTER (WHERE status_code <> 429) AS counted,
       greatest(count(*) FILTER (WHERE status_code <> 429) - 100, 0) AS over_quota,
       count(*) FILTER (WHERE content_length > 1048576) AS oversized
FROM g GROUP BY 1, 2
