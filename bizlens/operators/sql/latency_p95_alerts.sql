WITH d AS (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, duration_ms
  FROM (SELECT DISTINCT log_id, ts, duration_ms FROM service_logs
        WHERE category = 'GatewayLogs' AND duration_ms IS NOT NULL)
),
k AS (
  SELECT window_start, duration_ms,
         row_number() OVER (PARTITION BY window_start ORDER BY duration_ms) AS rn,
         count(*) OVER (PARTITION BY window_start) AS n
  FROM d
),
lat AS (
  SELECT window_start, n AS requests, min(duration_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms
  FROM k GROUP BY window_start, n
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, requests, p95_ms, p95_ms > 5000 AS alert
FROM lat
