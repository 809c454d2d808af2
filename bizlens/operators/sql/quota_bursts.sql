WITH calls AS (
  SELECT DISTINCT log_id, COALESCE(NULLIF(client_id, ''), client_ip) AS client_key, ts
  FROM service_logs WHERE layer = 'gateway' AND status_code <> 429
), loads AS (
  SELECT *, COUNT(*) OVER (PARTITION BY client_key ORDER BY ts RANGE BETWEEN INTERVAL 59999999 MICROSECONDS PRECEDING AND CURRENT ROW) AS load FROM calls
)
SELECT client_key, ts::DATE AS day, COUNT(*) AS calls, MAX(load) AS peak_load, ARG_MAX(ts, (load, -EPOCH_US(ts))) AS peak_at,
       COUNT(*) FILTER (load > 100) AS over_quota
FROM loads GROUP BY ALL
