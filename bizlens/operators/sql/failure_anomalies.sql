WITH requests AS (SELECT DISTINCT log_id, DATE_TRUNC('hour', ts) AS hour, success FROM service_logs WHERE category = 'AppRequests'),
hours AS (
  SELECT h.hour, COUNT(log_id) AS requests, COUNT(*) FILTER (success = FALSE) AS failures
  FROM (SELECT UNNEST(GENERATE_SERIES(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM requests) h LEFT JOIN requests USING (hour) GROUP BY ALL
), history AS (
  SELECT a.hour, a.requests, a.failures, b.failures AS earlier,
         MEDIAN(b.failures) OVER (PARTITION BY a.hour) AS normal
  FROM hours a LEFT JOIN hours b ON b.hour < a.hour AND (EPOCH(a.hour) - EPOCH(b.hour)) % 604800 = 0
), judged AS (
  SELECT hour, requests, failures, COUNT(earlier) AS weeks, ANY_VALUE(normal) AS normal, MEDIAN(ABS(earlier - normal)) AS spread FROM history GROUP BY ALL
)
SELECT hour AS hour_start, requests, failures, weeks, normal, spread, COALESCE(weeks >= 3 AND failures > normal + 5 * GREATEST(spread, 1), FALSE) AS alert FROM judged
