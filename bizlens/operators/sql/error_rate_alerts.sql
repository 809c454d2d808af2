WITH er AS (
  SELECT to_timestamp(floor(epoch(ts) / 300) * 300) AS window_start, count(*) AS total,
         count(*) FILTER (WHERE success = false) AS failed
  FROM (SELECT DISTINCT log_id, ts, success FROM service_logs WHERE category = 'AppRequests')
  GROUP BY 1
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, total, failed,
       CAST(failed * 100 AS DOUBLE) / total AS error_rate, CAST(failed * 100 AS DOUBLE) / total > 5 AS alert
FROM er
