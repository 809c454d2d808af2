WITH r AS (
  SELECT DISTINCT log_id, ts, operation, success, duration_ms FROM service_logs WHERE layer = 'tool'
),
g AS (
  SELECT operation, CAST(ts AS DATE) AS day, count(*) AS calls,
         count(*) FILTER (WHERE success = false) AS failures
  FROM r GROUP BY 1, 2
),
d AS (
  SELECT operation, CAST(ts AS DATE) AS day, duration_ms,
         row_number() OVER (PARTITION BY operation, CAST(ts AS DATE) ORDER BY duration_ms) AS rn,
         count(*) OVER (PARTITION BY operation, CAST(ts AS DATE)) AS n
  FROM r WHERE duration_ms IS NOT NULL
),
p AS (
  SELECT operation, day, min(duration_ms) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_ms,
         min(duration_ms) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_ms
  FROM d GROUP BY 1, 2
)
SELECT g.operation, g.day, g.calls, g.failures, p.p50_ms, p.p95_ms
FROM g LEFT JOIN p ON p.operation = g.operation AND p.day = g.day
