WITH er AS (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS total,
         count(*) FILTER (WHERE success = false) AS failed
  FROM (SELECT DISTINCT log_id, ts, success FROM service_logs WHERE category = 'AppRequests')
  GROUP BY 1
),
d AS (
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
),
a AS (
  SELECT 'error_rate' AS rule, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
         CAST(failed * 100 AS DOUBLE) / total AS measure
  FROM er WHERE CAST(failed * 100 AS DOUBLE) / total > 5
  UNION ALL
  SELECT 'latency_p95', window_start, window_start + INTERVAL 5 MINUTE, CAST(p95_ms AS DOUBLE)
  FROM lat WHERE p95_ms > 5000
),
f AS (
  SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY rule ORDER BY window_start) = window_start
                 THEN 0 ELSE 1 END AS new_run
  FROM a
),
g AS (SELECT *, sum(new_run) OVER (PARTITION BY rule ORDER BY window_start ROWS UNBOUNDED PRECEDING) AS run FROM f)
SELECT rule, min(window_start) AS incident_start, max(window_end) AS incident_end, count(*) AS windows,
       max(measure) AS peak
FROM g GROUP BY rule, run
